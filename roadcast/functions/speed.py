"""Column expressions for speed export values and segment ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_id(start_id: Column, end_id: Column) -> Column:
    """``start-end``; NULL if either id is NULL (direction matters)."""
    return F.concat(start_id, F.lit("-"), end_id)


def finite_or_null(x: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def speed_value(text: Column) -> Column:
    """A speed cell as double: a number reads as itself (0 included); empty, 'NaN' and
    any other token are NULL."""
    return finite_or_null(text.try_cast("double"))


def speed_values(texts: Column) -> Column:
    """Element-wise ``speed_value`` over an array of cell texts, order kept."""
    return F.transform(texts.try_cast("array<double>"), finite_or_null)


# A cell holding any letter ('NaN', 'err', 'Infinity', '1e5') is not a decimal number.
_LETTER_CELL = r"[^,]*[A-Za-z][^,]*"


def speed_values_from_text(values_text: Column) -> Column:
    """Parse a comma-separated run of cells into an array of doubles in one pass.

    Cells holding a letter are blanked by one regular expression over the whole text,
    and the split cells are cast as one array, which keeps the work in generated code
    instead of a per-element lambda.  Equal to ``speed_values`` except that exponent
    notation (``1e5``) is read as missing, not as a number.
    """
    cleaned = F.regexp_replace(values_text, _LETTER_CELL, "")
    return F.split(cleaned, ",", -1).try_cast("array<double>")


def count_present(values: Column) -> Column:
    """Number of non-NULL elements of an array."""
    return F.size(F.array_compact(values))
