"""Column expressions that clean station weather report fields.

Every field of a report is text.  The cleaners turn measures into doubles and the
present-weather codes into intensities and flags; anything unreadable becomes NULL
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTERS = "[A-Za-z]"


def blank_to_null(c: Column) -> Column:
    """Empty text is missing."""
    return F.when(c != "", c)


def to_number(c: Column) -> Column:
    """Text as a finite double, NULL when unreadable."""
    v = c.try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def clean_temperature(c: Column) -> Column:
    """NULL if empty or containing '*'; otherwise letters are removed ('31s' is 31)."""
    c = blank_to_null(c)
    return F.when(~c.contains("*"), to_number(F.regexp_replace(c, _LETTERS, "")))


def clean_precipitation(c: Column) -> Column:
    """A trace ('T') is 0.0 and counts in means; otherwise letters are removed."""
    c = blank_to_null(c)
    return F.when(c.contains("T"), F.lit(0.0)).otherwise(to_number(F.regexp_replace(c, _LETTERS, "")))


def clean_visibility(c: Column) -> Column:
    """Letters removed ('1.50V' is 1.5)."""
    return to_number(F.regexp_replace(blank_to_null(c), _LETTERS, ""))


def clean_wind(c: Column) -> Column:
    """Wind speed or gust: the suspect marker 's' removed; empty is missing, not zero."""
    return to_number(F.replace(blank_to_null(c), F.lit("s"), F.lit("")))


def precip_intensity(code: Column, token: str) -> Column:
    """0 without ``token``; else 1 if '-' occurs anywhere in the text, 3 if '+' does,
    else 2.  A NULL code is 0."""
    c = F.coalesce(code, F.lit(""))
    level = F.when(c.contains("-"), 1).when(c.contains("+"), 3).otherwise(2)
    return F.when(c.contains(token), level).otherwise(0).cast("int")


def has_token(code: Column, *tokens: str) -> Column:
    """1 if any token occurs in the code text, else 0 (case-sensitive)."""
    c = F.coalesce(code, F.lit(""))
    cond = None
    for t in tokens:
        cond = c.contains(t) if cond is None else cond | c.contains(t)
    return cond.cast("int")


def hour_of(obs_time: Column) -> Column:
    """The hour of a zoneless 'yyyy-MM-ddTHH:mm:ss' text, by cutting the text (no time
    zone is ever applied); NULL when the result is not a timestamp."""
    return F.concat(F.substring(obs_time, 1, 13), F.lit(":00:00")).try_cast("timestamp_ntz")


def format_measure(x: Column) -> Column:
    """Two decimals, or 'NaN' for a missing value."""
    return F.when(x.isNull(), F.lit("NaN")).otherwise(F.format_string("%.2f", x))
