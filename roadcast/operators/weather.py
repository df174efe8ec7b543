"""Weather operators: clean station reports and reduce them to hourly and daily rows.

The hourly reduction is one ``groupBy(station, hour)`` whose aggregates are all
algebraic, so Spark combines them map-side before the shuffle.  That includes the
intensity rule for reports holding both a light and a heavy sign, which is expressed
through the earliest and latest report times instead of an order-dependent fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions import weather as wx
from roadcast.sources.schemas import HOURLY_WEATHER_LEVELS, HOURLY_WEATHER_MEASURES

MEASURE_FIELDS = ("temp", "precip", "visibility", "wind_speed", "wind_gust")

_CLEANERS = {
    "temp": wx.clean_temperature,
    "precip": wx.clean_precipitation,
    "visibility": wx.clean_visibility,
    "wind_speed": wx.clean_wind,
    "wind_gust": wx.clean_wind,
}


def kept_reports(reports: DataFrame, year: str = "2019") -> DataFrame:
    """Reports of one year that are not daily or monthly summaries ('SO...').

    A NULL report type is kept; rows whose hour is not a timestamp are dropped.
    """
    not_summary = ~F.coalesce(F.col("report_type").startswith("SO"), F.lit(False))
    kept = reports.filter(F.col("obs_time").startswith(year) & not_summary)
    return kept.withColumn("hour", wx.hour_of(F.col("obs_time"))).filter(F.col("hour").isNotNull())


def clean_weather_reports(reports: DataFrame, year: str = "2019", keep_code: bool = False) -> DataFrame:
    """Kept reports with numeric measures, rain/snow intensities and condition flags."""
    kept = kept_reports(reports, year)
    code = F.col("present_weather")
    return kept.select(
        "station", "obs_time", "hour", "report_type", *(["present_weather"] if keep_code else []),
        *[_CLEANERS[f](F.col(f)).alias(f) for f in ("temp", "precip", "visibility", "wind_gust", "wind_speed")],
        wx.precip_intensity(code, "RA").alias("rain"),
        wx.precip_intensity(code, "SN").alias("snow"),
        wx.has_token(code, "BR").alias("mist"),
        wx.has_token(code, "FG").alias("fog"),
        wx.has_token(code, "HZ", "FU").alias("haze"),
        wx.has_token(code, "FZ").alias("freezing"),
    )


def is_unreadable(field: str) -> Column:
    """Whether a measure field holds text that is neither a number nor a declared gap.

    A temperature holding '*' is a declared missing value and a precipitation holding
    'T' a trace.
    """
    raw, declared = F.col(field), {"temp": "*", "precip": "T"}.get(field)
    bad = (raw != "") & _CLEANERS[field](raw).isNull()
    return bad & ~raw.contains(declared) if declared else bad


def weather_report_rejects(reports: DataFrame, year: str = "2019") -> DataFrame:
    """Measure fields of kept reports whose text is present but unreadable."""
    cells = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f).alias("raw"), is_unreadable(f).alias("bad")) for f in MEASURE_FIELDS
    ])
    long = kept_reports(reports, year).select("station", "obs_time", F.inline(cells))
    return long.filter("bad").select("station", "obs_time", "field", "raw")


_MEASURE_SOURCES = {"temp": "temp", "precipitation": "precip", "visibility": "visibility",
                    "wind_gust": "wind_gust", "wind_speed": "wind_speed"}
_FLAGS = ("mist", "fog", "haze", "freezing")
_INTENSITIES = (("RA", "rain"), ("SN", "snow"))

HOURLY_PARTIALS_SCHEMA = ", ".join(
    ["station string", "hour timestamp_ntz"]
    + [f"{m}_{s} {t}" for m in _MEASURE_SOURCES for s, t in (("sum", "double"), ("n", "bigint"))]
    + [f"{lv}_{s} {t}" for _, lv in _INTENSITIES
       for s, t in (("plain_first", "string"), ("mixed_last", "string"), ("max", "int"))]
    + [f"{f} int" for f in _FLAGS]
)


def hourly_partials(clean: DataFrame) -> DataFrame:
    """Mergeable per-(station, hour) state of a set of cleaned reports.

    Sums and counts of each measure, the maximum of each flag, and for rain and snow the
    largest per-report level, the earliest time of a report holding the token with no
    sign and the latest time of one holding both '-' and '+'.  Partials of disjoint
    report sets merge with ``merge_hourly_partials``; ``finish_hourly`` turns them into
    hourly rows.  Every piece is algebraic, so the groupBy combines map-side.
    """
    code = F.coalesce(F.col("present_weather"), F.lit(""))
    minus, plus = code.contains("-"), code.contains("+")
    aggs = []
    for m, src in _MEASURE_SOURCES.items():
        aggs += [F.sum(src).alias(f"{m}_sum"), F.count(src).alias(f"{m}_n")]
    for token, level in _INTENSITIES:
        has = code.contains(token)
        aggs += [
            F.min(F.when(has & ~minus & ~plus, F.col("obs_time"))).alias(f"{level}_plain_first"),
            F.max(F.when(has & minus & plus, F.col("obs_time"))).alias(f"{level}_mixed_last"),
            F.max(level).alias(f"{level}_max"),
        ]
    aggs += [F.max(f).alias(f) for f in _FLAGS]
    return clean.groupBy("station", "hour").agg(*aggs)


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """Combine partial rows of the same station and hour."""
    aggs = []
    for m in _MEASURE_SOURCES:
        aggs += [F.sum(f"{m}_sum").alias(f"{m}_sum"), F.sum(f"{m}_n").alias(f"{m}_n")]
    for _, level in _INTENSITIES:
        aggs += [
            F.min(f"{level}_plain_first").alias(f"{level}_plain_first"),
            F.max(f"{level}_mixed_last").alias(f"{level}_mixed_last"),
            F.max(f"{level}_max").alias(f"{level}_max"),
        ]
    aggs += [F.max(f).alias(f) for f in _FLAGS]
    return partials.groupBy("station", "hour").agg(*aggs)


def _round_half_up(mean):
    """Two decimals, half-up, of a mean of readings with few decimals.

    The mean goes through a decimal with ten places first, so a binary value just
    below a tie (5.8149999... for the mean of 5.81 and 5.82) rounds like the exact
    decimal mean it stands for (5.82).
    """
    return F.round(mean.cast("decimal(38,10)"), 2).cast("double")


def finish_hourly(partials: DataFrame) -> DataFrame:
    """Hourly rows from merged partials: rounded means, levels and flags."""
    def level(name):
        first, last = F.col(f"{name}_plain_first"), F.col(f"{name}_mixed_last")
        return F.when(first < last, F.lit(3)).otherwise(F.coalesce(F.col(f"{name}_max"), F.lit(0))).cast("int").alias(name)
    return partials.select(
        "station", F.col("hour").alias("ds"),
        *[_round_half_up(F.try_divide(F.col(f"{m}_sum"), F.col(f"{m}_n"))).alias(m) for m in HOURLY_WEATHER_MEASURES],
        level("rain"), level("snow"),
        *[F.col(f).cast("int").alias(f) for f in _FLAGS],
    )


def hourly_weather(reports: DataFrame, year: str = "2019") -> DataFrame:
    """One row per station and hour with a kept report.

    Measures are the mean of the present values (each report counts, repeats too),
    rounded half-up to two decimals; precipitation is averaged, not summed.  Flags are
    the maximum.  Rain (and snow) is 3 when a report with neither sign precedes one
    holding both '-' and '+', otherwise the largest per-report level.
    """
    return finish_hourly(hourly_partials(clean_weather_reports(reports, year, keep_code=True)))


def forward_fill(hourly: DataFrame, columns=tuple(HOURLY_WEATHER_MEASURES), key: str = "station",
                 order: str = "ds") -> DataFrame:
    """Carry each column's last non-NULL value forward per key in time order.

    No limit on the gap; leading NULLs stay; no row is added.  A station holds one row
    per hour, so each window partition is bounded by the hours covered.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = {c: F.last(F.col(c), ignorenulls=True).over(w) for c in columns}
    return hourly.withColumns(filled)


def daily_weather_covariates(filled: DataFrame, key: str = "station") -> DataFrame:
    """Per station and date: maxima of visibility, rain, snow and freezing, and their
    sum with NULL counted as 0 as ``weather_score``."""
    daily = filled.groupBy(key, F.col("ds").cast("date").alias("ds")).agg(
        F.max("visibility").alias("visibility"),
        F.max("rain").alias("rain"),
        F.max("snow").alias("snow"),
        F.max("freezing").alias("freezing"),
    )
    score = sum(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in ("visibility", "rain", "snow", "freezing"))
    return daily.withColumn("weather_score", score)
