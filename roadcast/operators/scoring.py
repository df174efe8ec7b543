"""Holdout scoring: per-series errors, their distribution and side-by-side comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MISSING_RULES = ("skip", "propagate")


def forecast_errors(df: DataFrame, keys, score_from: str, score_until: str, missing: str = "skip",
                    y: str = "y", yhat: str = "yhat", ds: str = "ds") -> DataFrame:
    """Errors per key over days in ``[score_from, score_until)``.

    ``root_sse`` is the root of the summed squared residuals (not divided by n),
    ``rmse`` the usual root mean, ``n`` the number of days with both values.  Under
    ``missing='skip'`` days lacking a value are ignored; under ``'propagate'`` one
    such day voids both errors.  Both are NULL when ``n`` is 0.
    """
    if missing not in MISSING_RULES:
        raise ValueError(f"missing must be one of {MISSING_RULES}")
    keys = [keys] if isinstance(keys, str) else list(keys)
    window = (F.col(ds) >= F.lit(score_from).cast("date")) & (F.col(ds) < F.lit(score_until).cast("date"))
    both = F.col(y).isNotNull() & F.col(yhat).isNotNull()
    resid2 = F.when(both, F.pow(F.col(yhat) - F.col(y), 2))
    agg = df.filter(window).groupBy(*keys).agg(
        F.sum(resid2).alias("_sse"),
        F.count_if(both).alias("n"),
        F.count_if(~both).alias("_gaps"),
    )
    sse = F.col("_sse")
    if missing == "propagate":
        sse = F.when(F.col("_gaps") == 0, sse)
    sse = F.when(F.col("n") > 0, sse)
    return agg.select(
        *keys,
        F.sqrt(sse).alias("root_sse"),
        F.sqrt(F.try_divide(sse, F.col("n"))).alias("rmse"),
        "n",
    )


def error_histogram(errors: DataFrame, value: str = "root_sse", bins: int = 20, by=(), per=()) -> DataFrame:
    """Equal-width histogram of non-NULL values: one range per ``by`` group, counts per
    ``by + per`` group.

    Bin ``k`` (1..bins) covers ``[lo + (k-1)w, lo + kw)`` with ``w = (hi - lo)/bins``;
    the last bin also holds ``hi``.  Equal ``lo`` and ``hi`` widen to ``lo - 0.5 ..
    hi + 0.5``.  All bins of every group holding a value are returned, empty ones with
    ``n = 0``; without values there are no rows.
    """
    by, per = list(by), list(per)
    vals = errors.filter(F.col(value).isNotNull()).select(*by, *per, F.col(value).alias("_v"))
    if not by:
        vals = vals.withColumn("_all", F.lit(0))
    keys = by or ["_all"]
    rng = vals.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    same = F.col("_lo") == F.col("_hi")
    rng = rng.select(
        *keys,
        F.when(same, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("lo"),
        F.when(same, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins).drop("hi")
    # The range table has one row per group (a handful): attaching it is a broadcast of
    # a few scalars, not a pairing of rows.
    binned = vals.join(F.broadcast(rng), keys)
    k = F.least(F.floor((F.col("_v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int")
    counts = binned.groupBy(*keys, *per, k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    groups = vals.groupBy(*keys, *per).agg(F.count(F.lit(1)).alias("_n")).drop("_n")
    spine = groups.join(F.broadcast(rng), keys).select(
        *keys, *per, "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    out = spine.join(counts, keys + per + ["bin"], "left")
    return out.select(
        *by, *per, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def error_quantiles(errors: DataFrame, value: str = "root_sse",
                    probabilities=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the non-NULL values with a mergeable sketch.

    Each result is one of the input values whose rank is within ``N / accuracy`` of
    ``p * N``; no rows when there is no value.
    """
    vals = errors.filter(F.col(value).isNotNull())
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = vals.agg(
        F.percentile_approx(value, probs, accuracy).alias("_q"), F.count(F.lit(1)).alias("_n")
    ).filter(F.col("_n") > 0)
    return q.select(F.inline(F.arrays_zip(probs.alias("p"), F.col("_q").alias("value"))))


def pair_errors(scores: DataFrame, key: str = "segment_id", variant: str = "variant",
                value: str = "root_sse", names=("baseline", "regressors"),
                columns=("baseline_error", "regressor_error")) -> DataFrame:
    """Each key's errors of two variants side by side (a pivot with fixed values)."""
    wide = scores.groupBy(key).pivot(variant, list(names)).agg(F.first(value))
    return wide.select(key, *[F.col(n).alias(c) for n, c in zip(names, columns)])
