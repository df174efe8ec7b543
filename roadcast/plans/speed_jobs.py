"""Speed jobs over a folder of raw tables.

Each function takes the session and the folder holding the raw Parquet tables and
returns a DataFrame.  Jobs that also write files (extracts, quarantine) write them below
the session's shared folder unless an output path is given, and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import panel as pnl
from roadcast.operators import scoring
from roadcast.operators import segments as seg
from roadcast.operators import speeds as spd
from roadcast.operators import weekday_trend as wt
from roadcast.session import fresh_dir
from roadcast.sources import extract, tables

SPLIT_DATE = "2020-01-01"
SCORE_UNTIL = "2020-03-31"  # the holdout without its last day
ORIGIN = "2019-01-01"


def _parsed(spark, tables_dir, keep_text=False):
    return spd.parse_speed_lines(tables.speed_exports(spark, tables_dir), keep_text=keep_text)


def parsed_speed_lines(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Well-formed export lines as ids and a vector of hourly speeds; the others go to a quarantine folder."""
    return quarantined_lines(spark, tables_dir, quarantine).select("period", "segment_id", "start_id", "end_id", "speeds", "n_present")


def speed_line_rejects(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Malformed export lines with the reason they were rejected, from the quarantine folder they are written to."""
    return write_quarantine(spark, tables_dir, quarantine)


def quarantined_lines(spark: SparkSession, tables_dir: str, quarantine: str | None = None, packed: bool = False) -> DataFrame:
    """Well-formed lines, once the others are in the quarantine folder; raw lines are parsed once for both."""
    parsed, rejects = spd.split_lines(tables.speed_exports(spark, tables_dir), packed=packed)
    write_quarantine(spark, tables_dir, quarantine, rejects)
    return parsed


def write_quarantine(spark: SparkSession, tables_dir: str, path: str | None = None, rejects: DataFrame | None = None) -> DataFrame:
    """Write rejected lines, found anew unless given, to a quarantine folder partitioned by reason; return them."""
    path = path or fresh_dir(spark, "speed-quarantine")
    rejects = spd.speed_line_rejects(tables.speed_exports(spark, tables_dir)) if rejects is None else rejects
    rejects.write.mode("errorifexists").partitionBy("reason").parquet(path)
    return spark.read.schema(rejects.schema).parquet(path).select("period", "reason", "n_values", "line")


def speed_export_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage profile per export period and segment."""
    return spd.speed_export_quality(tables.speed_exports(spark, tables_dir))


def hourly_speeds_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows of every well-formed line on the elapsed-hour clock."""
    return spd.unpivot_hours(_parsed(spark, tables_dir), clock="elapsed")


def hourly_speeds_wall_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows reading each export as 24 plain clock hours per day."""
    return spd.unpivot_hours(_parsed(spark, tables_dir), clock="wall")


def daily_mean_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean speed per segment and local day."""
    return spd.daily_mean_speed(_parsed(spark, tables_dir))


def matched_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments exported in both periods, with line and pair counts."""
    return spd.matched_segments(_parsed(spark, tables_dir))


def first_n_segments(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The modelling set: the first n matched ids in text order."""
    return spd.first_n_segments(spd.matched_segments(_parsed(spark, tables_dir)), n)


def speed_extract_first_n(spark: SparkSession, tables_dir: str, n: int = 1000, path: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Extract job: match both periods, keep the first n pairs by id, write the extract.

    Malformed lines go to a quarantine folder, a new one unless given.
    """
    path = path or fresh_dir(spark, "extract-first-n")
    if _exists(spark, path):
        raise FileExistsError(f"the output folder {path} already exists")
    pairs = spd.first_n_pairs(quarantined_lines(spark, tables_dir, quarantine, packed=True), n, packed=True)
    extract.write_series_extract(pairs, path)
    return extract.read_series_extract(spark, path)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def segment_list_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean segment ids of every allow-list."""
    return seg.segment_list_entries(tables.segment_lists(spark, tables_dir))


def listed_segment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listed segments each export period covers."""
    entries = seg.segment_list_entries(tables.segment_lists(spark, tables_dir))
    return seg.listed_segment_coverage(entries, _parsed(spark, tables_dir))


def _validation_pairs(spark, tables_dir, list_name, keep_text):
    entries = seg.segment_list_entries(tables.segment_lists(spark, tables_dir))
    lines = seg.select_segments(_parsed(spark, tables_dir, keep_text=keep_text), seg.listed_ids(entries, list_name))
    return spd.match_periods(lines, keep_text=keep_text)


def write_validation_extract(spark: SparkSession, tables_dir: str, path: str, list_name: str = "validation") -> None:
    """Write the extract of one allow-list's segments (all pairs, no order, no limit)."""
    extract.write_series_extract(_validation_pairs(spark, tables_dir, list_name, True), path)


def speed_extract_validation(spark: SparkSession, tables_dir: str, list_name: str = "validation",
                             path: str | None = None) -> DataFrame:
    """Validation extract job: restrict to a named allow-list, match, write the extract."""
    path = path or fresh_dir(spark, f"extract-{list_name}")
    write_validation_extract(spark, tables_dir, path, list_name)
    return extract.read_series_extract(spark, path)


def extract_readback(spark: SparkSession, tables_dir: str, list_name: str = "validation") -> DataFrame:
    """Write the validation extract, then read it back as the modelling step does."""
    path = fresh_dir(spark, f"extract-{list_name}")
    write_validation_extract(spark, tables_dir, path, list_name)
    return extract.read_series_extract(spark, path)


def extract_daily_panel(spark: SparkSession, tables_dir: str, list_name: str = "validation") -> DataFrame:
    """Daily train/test panel rebuilt from a written validation extract."""
    back = extract_readback(spark, tables_dir, list_name)
    return spd.daily_speed_panel(extract.extract_as_lines(back), split_date=SPLIT_DATE)


def daily_speed_panel(spark: SparkSession, tables_dir: str, only: DataFrame | None = None) -> DataFrame:
    """Dense daily panel of matched segments with train/test split; ``only`` may list the segment ids wanted."""
    lines = _parsed(spark, tables_dir)
    if only is not None:
        lines = seg.select_segments(lines, only)
    return spd.daily_speed_panel(lines, split_date=SPLIT_DATE)


def series_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficient of variation of each segment's training days."""
    return pnl.series_cv(daily_speed_panel(spark, tables_dir))


def flat_series_screen(spark: SparkSession, tables_dir: str, min_cv: float = 0.01) -> DataFrame:
    """Which series pass the flatness gate."""
    return pnl.flat_series_screen(pnl.series_cv(daily_speed_panel(spark, tables_dir)), min_cv)


def forecast_frame(spark: SparkSession, tables_dir: str, horizon_days: int = 91) -> DataFrame:
    """Dates each series is predicted for: observed training days plus the holdout."""
    return pnl.forecast_frame(daily_speed_panel(spark, tables_dir), SPLIT_DATE, horizon_days)


def weekday_trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-form weekday-plus-trend forecast of every panel series."""
    return wt.weekday_trend_forecast(daily_speed_panel(spark, tables_dir), origin=ORIGIN)


def weekday_trend_scores(spark: SparkSession, tables_dir: str, missing: str = "skip") -> DataFrame:
    """Holdout errors of the weekday-plus-trend forecast, last holdout day excluded."""
    fc = weekday_trend_forecast(spark, tables_dir)
    return scoring.forecast_errors(fc, "segment_id", SPLIT_DATE, SCORE_UNTIL, missing)


def weekday_trend_scores_propagate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same scores where one missing scored day voids a series' error."""
    return weekday_trend_scores(spark, tables_dir, missing="propagate")


def weekday_trend_error_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """20-bin histogram of the per-series holdout errors."""
    return scoring.error_histogram(weekday_trend_scores(spark, tables_dir), "root_sse", bins)


def weekday_trend_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of the per-series holdout errors."""
    return scoring.error_quantiles(weekday_trend_scores(spark, tables_dir), "root_sse")
