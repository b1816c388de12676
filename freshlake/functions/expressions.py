"""Column expressions shared by the cleansing steps and the reports.

All of them are built from Spark's own functions, so they stay inside whole-stage code
generation. Parsing and casting use the ``try_*`` forms: with ANSI mode on, a bad value
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

MONEY = "decimal(10,2)"
PERCENT = "decimal(5,2)"

# Text shapes accepted by the parsers; anything else is NULL.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SECONDS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
MINUTES_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"

# A proper SHA-256 digest: 64 lowercase hex characters.
DIGEST_PATTERN = r"^[0-9a-f]{64}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(c: ColumnOrName) -> Column:
    """The last path segment of a file URI (the business file's own name)."""
    return F.substring_index(_col(c), "/", -1)


def mask_sha256(c: ColumnOrName) -> Column:
    """Unsalted SHA-256 of the exact UTF-8 text as 64 lowercase hex characters.

    No trimming or case folding; NULL stays NULL. This is pseudonymisation: equal inputs
    give equal digests, so the values still join.
    """
    return F.sha2(_col(c), 256)


def blank_to_null(c: ColumnOrName) -> Column:
    """Exactly the empty string becomes NULL; whitespace is kept."""
    return F.nullif(_col(c), F.lit(""))


def parse_date(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd`` text that is a real date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_timestamp(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text that is a valid time, else NULL; no fallback."""
    c = _col(c)
    return F.when(c.rlike(SECONDS_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")))


def parse_timestamp_fallback(c: ColumnOrName) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, else ``yyyy-MM-dd HH:mm`` with zero seconds, else NULL."""
    c = _col(c)
    return F.coalesce(
        parse_timestamp(c),
        F.when(c.rlike(MINUTES_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm"))),
    )


def to_money(c: ColumnOrName) -> Column:
    """A number as ``decimal(10,2)``: its shortest decimal text rounded half-up, NULL if it
    does not fit."""
    return _col(c).try_cast(MONEY)


def to_percent(c: ColumnOrName) -> Column:
    """A number as ``decimal(5,2)``, rounded half-up, NULL if it does not fit."""
    return _col(c).try_cast(PERCENT)


def calendar_day(c: ColumnOrName) -> Column:
    """The date of a timestamp."""
    return _col(c).cast("date")


def round_half_up(c: ColumnOrName, scale: int) -> Column:
    """Half-up rounding (``round``, not the banker's ``bround``)."""
    return F.round(_col(c), scale)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole-second difference ÷ 60, rounded half-up to 2 places, as a double.

    NULL if either end is NULL; negative when ``end`` precedes ``start``. The division is
    done in decimal so the rounding is exact.
    """
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return F.round(seconds.cast("decimal(20,0)") / F.lit(60), 2).cast("double")


def _line_amount(qty: ColumnOrName, price: ColumnOrName, factor: Column) -> Column:
    exact = _col(qty).cast("decimal(10,0)") * _col(price) * factor * F.lit(Decimal("0.01"))
    return F.round(exact, 2).try_cast(MONEY)


def net_price(qty: ColumnOrName, price: ColumnOrName, pct: ColumnOrName) -> Column:
    """qty × price × (100 − pct) / 100, exact, half-up to 2 places, ``decimal(10,2)``.

    NULL if any input is NULL or the result does not fit.
    """
    return _line_amount(qty, price, F.lit(100) - _col(pct))


def discount_amount(qty: ColumnOrName, price: ColumnOrName, pct: ColumnOrName) -> Column:
    """qty × price × pct / 100, exact, half-up to 2 places, rounded independently of
    :func:`net_price`."""
    return _line_amount(qty, price, _col(pct))


def flag_incomplete(status: ColumnOrName, start: ColumnOrName, end: ColumnOrName) -> Column:
    """True when either time is NULL, or the status is known and not exactly ``success``.

    Never NULL: a NULL status with both times present is complete.
    """
    s = _col(status)
    flag = _col(start).isNull() | _col(end).isNull() | (s.isNotNull() & (s != F.lit("success")))
    return F.coalesce(flag, F.lit(False))


def conditional_sum(predicate: Column, value: ColumnOrName | None = None) -> Column:
    """Sum of ``value`` (or 1) over rows matching ``predicate``; 0 when none match."""
    if value is None:
        return F.count_if(predicate)
    return F.coalesce(F.sum(F.when(predicate, _col(value))), F.lit(0))


def exact_ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: int) -> Column:
    """numerator ÷ denominator as an exact decimal quotient, rounded half-up to ``scale``
    places and returned as a double. NULL when the denominator is 0 or NULL."""
    n = _col(numerator).cast("decimal(20,0)")
    d = _col(denominator).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), scale).cast("double")


def exact_mean_2dp(value: ColumnOrName, predicate: Column | None = None) -> Column:
    """Exact mean of 2-place values (e.g. minutes), rounded half-up to 2 places, as a double.

    Only non-NULL values (matching ``predicate``) count; NULL when there are none.
    """
    v = _col(value).cast("decimal(12,2)")
    if predicate is not None:
        v = F.when(predicate, v)
    return F.round(F.try_divide(F.sum(v), F.count(v)), 2).cast("double")


def fill_zero(c: ColumnOrName, data_type: str) -> Column:
    """Replace NULL with a zero of the given type (after an outer join)."""
    return F.coalesce(_col(c), F.lit(0).cast(data_type))
