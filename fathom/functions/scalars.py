"""Column expressions used across the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation and never calls back into Python.
Where ANSI mode would raise (bad casts, out-of-range indexes, zero divisors)
the ``try_*`` variants return null instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing: NaN becomes null, everything else is kept."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_present(c: str | Column) -> Column:
    """True when a value is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def threshold_label(c: str | Column, above: float = 15) -> Column:
    """1.0 when strictly above the threshold, 0.0 otherwise, null stays null."""
    return (col_of(c) > F.lit(above)).cast("double")


def right_closed_bins(c: str | Column, edges: Sequence[float]) -> Column:
    """Label of the right-closed bin ``(lo, hi]`` holding each value.

    Values at or below the first edge, above the last edge, null or NaN get
    null. Labels read like ``(0.0, 2.5]``.
    """
    c = col_of(c)
    expr = None
    for lo, hi in zip(edges[:-1], edges[1:]):
        label = f"({float(lo)}, {float(hi)}]"
        cond = (c > F.lit(float(lo))) & (c <= F.lit(float(hi))) & ~F.isnan(c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def equal_width_bin(c: str | Column, lo: str | Column, hi: str | Column, bins: int) -> Column:
    """Bin index in ``0..bins-1`` of ``c`` over ``[lo, hi]`` in equal widths.

    The maximum falls in the last bin; a degenerate range (``hi == lo``) puts
    every value in bin 0. Null input gives null.
    """
    c, lo, hi = col_of(c), col_of(lo), col_of(hi)
    raw = F.floor((c - lo) / (hi - lo) * F.lit(bins)).cast("int")
    return (F.when(c.isNull(), F.lit(None).cast("int"))
            .when(hi == lo, F.lit(0))
            .otherwise(F.least(raw, F.lit(bins - 1))))


def md5_bucket(salt: str, *keys: str | Column) -> Column:
    """Portable hash: the first eight hex digits of md5('<salt>:<k1>:<k2>...').

    The value is the same in any engine that has md5, which makes keyed
    train/test splits and folds repeatable and independent of partitioning.
    """
    parts: list[Column] = [F.lit(f"{salt}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(col_of(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def parse_day_month_year(c: str | Column) -> Column:
    """Parse text such as ``9-May-14`` (day, month name, two-digit year).

    Month names match in any case, two-digit years mean 2000-2099, and text
    that is not a real date (``31-Feb-15``, ``''``, ISO forms) gives null.
    """
    c = col_of(c)
    shaped = c.rlike(r"^\d{1,2}-[A-Za-z]{3}-\d{2}$")
    return F.when(shaped, F.try_to_date(c, "d-MMM-yy"))


def year_month(date_col: str | Column) -> Column:
    """``yyyy-MM`` key of a date; null stays null."""
    return F.date_format(col_of(date_col), "yyyy-MM")


def string_prefix(c: str | Column, n: int) -> Column:
    """First ``n`` characters."""
    return F.substring(col_of(c), 1, n)


def split_get(c: str | Column, sep: str, index: int) -> Column:
    """Split on a literal separator and take a 0-based item; null if absent."""
    import re
    return F.get(F.split(col_of(c), re.escape(sep)), index)


def round_abs(c: str | Column) -> Column:
    """Round half away from zero to a whole number, then take the absolute value."""
    return F.abs(F.round(col_of(c), 0))


def strip_white(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def clean_code(c: str | Column) -> Column:
    """Strip surrounding white space and upper-case a short code."""
    return F.upper(strip_white(c))


def epoch_seconds_to_timestamp(c: str | Column) -> Column:
    """Text of decimal digits as seconds after 1970-01-01 UTC; other text gives null."""
    c = col_of(c)
    return F.when(c.rlike(r"\A[0-9]+\z"), F.timestamp_seconds(c.try_cast("bigint")))


def epoch_seconds_to_utc_date(c: str | Column) -> Column:
    """The UTC calendar date of text epoch seconds, whatever the session time zone;
    text that is not all decimal digits gives null."""
    c = col_of(c)
    days = F.floor(c.try_cast("bigint") / F.lit(86400)).cast("int")
    return F.when(c.rlike(r"\A[0-9]+\z"), F.date_from_unix_date(days))


SHARES_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def trimmed_matches(c: str | Column, pattern: str) -> Column:
    """Whether the value, with surrounding white space removed, matches ``pattern``.

    Null input gives false.
    """
    return F.coalesce(strip_white(c).rlike(pattern), F.lit(False))


def parse_decimal_text(c: str | Column, pattern: str = SHARES_PATTERN,
                       dtype: str = "decimal(38,10)") -> Column:
    """Parse typed-in numbers: trimmed, optional sign, digits, optional decimals."""
    t = strip_white(c)
    return F.when(trimmed_matches(c, pattern), F.regexp_replace(t, r"^\+", "").try_cast(dtype))


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` that gives null, not an error, on a zero divisor."""
    return F.try_divide(col_of(a), col_of(b))


def vector_element(c: str | Column, i: int) -> Column:
    """The 0-based slot ``i`` of an ML vector column, as a double."""
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(col_of(c)).getItem(i)


def indices_to_terms(indices: str | Column, vocab: list[str]) -> Column:
    """Look up each vocabulary index of an array, in order (null when out of range)."""
    terms = F.array(*[F.lit(t) for t in vocab])
    return F.transform(col_of(indices), lambda i: F.get(terms, i))
