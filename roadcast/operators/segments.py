"""Segment allow-lists: parse typed list lines and check them against the exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions import speed as sp
from roadcast.operators.speeds import FIRST, SECOND

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def strip_space(c: Column) -> Column:
    """Remove spaces, tabs, CR and LF at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def entry_ids(entry: Column) -> Column:
    """The ids of a typed entry as a struct of ``start_id`` and ``end_id``, both NULL if it has no two of them."""
    parts = F.split(strip_space(entry), ",", -1)
    start, end = (strip_space(F.get(parts, F.lit(i))) for i in (0, 1))
    whole = (F.size(parts) == 2) & (start != "") & (end != "")
    return F.struct(F.when(whole, start).alias("start_id"), F.when(whole, end).alias("end_id"))


def segment_list_entries(lists: DataFrame) -> DataFrame:
    """Clean ``list_name, ordinal, start_id, end_id, segment_id`` per well-formed entry.

    An entry is kept when, stripped of white space at both ends, it splits on a single
    comma into two ids that are non-empty once stripped themselves.  Other entries
    (NULL, another separator, one or three ids) are dropped; repeats stay.
    """
    parts = lists.select("list_name", "ordinal", F.inline(F.array(entry_ids(F.col("entry")))))
    parts = parts.filter(F.col("start_id").isNotNull())
    return parts.withColumn("segment_id", sp.segment_id(F.col("start_id"), F.col("end_id")))


def listed_ids(entries: DataFrame, list_name: str) -> DataFrame:
    """Distinct segment ids of one list."""
    return entries.filter(F.col("list_name") == list_name).select("segment_id").distinct()


def select_segments(parsed: DataFrame, ids: DataFrame) -> DataFrame:
    """Lines whose segment_id is listed (direction matters); a semi join, so listing an
    id twice changes nothing.  The planner broadcasts the list when it is small."""
    return parsed.join(ids, "segment_id", "left_semi")


def listed_segment_coverage(entries: DataFrame, parsed: DataFrame,
                            first: str = FIRST, second: str = SECOND) -> DataFrame:
    """Per list and listed id: how often it is listed and whether each period exports it."""
    listed = entries.groupBy("list_name", "segment_id").agg(F.count(F.lit(1)).alias("times_listed"))
    exported = parsed.groupBy("segment_id").agg(
        F.max(F.col("period") == first).alias("in_2019"),
        F.max(F.col("period") == second).alias("in_2020"),
    )
    cov = listed.join(exported, "segment_id", "left")
    return cov.select(
        "list_name", "segment_id", "times_listed",
        F.coalesce("in_2019", F.lit(False)).alias("in_2019"),
        F.coalesce("in_2020", F.lit(False)).alias("in_2020"),
    )
