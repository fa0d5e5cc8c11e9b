"""Column expressions.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that mean "no value" in the weekly KPI export (compared in lower case).
MISSING_TOKENS = ("", "na", "n/a", "null", "nan")
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, built from text so no time zone is applied."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def week_start(c: str | Column) -> Column:
    """Monday on or before the given date, as a DATE."""
    return F.trunc(_col(c).cast("date"), "week")


def compact_id(c: str | Column) -> Column:
    """The user id with every hyphen removed."""
    return F.replace(_col(c), F.lit("-"), F.lit(""))


def house_edge(rtp: str | Column, default_rtp: Decimal) -> Column:
    """``1 - rtp``, falling back to ``default_rtp`` when the rate is missing."""
    return F.lit(Decimal(1)) - F.coalesce(_col(rtp), F.lit(default_rtp))


def ratio_or_zero(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as a double, 0 when the divisor is 0 or the ratio is not finite."""
    q = F.try_divide(_col(a).cast("double"), _col(b).cast("double"))
    finite = q.isNotNull() & ~F.isnan(q) & (F.abs(q) != F.lit(float("inf")))
    return F.when(finite, q).otherwise(F.lit(0.0))


def ratio_or_null(a: str | Column, b: str | Column) -> Column:
    """``a / NULLIF(b, 0)``: NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(a), F.nullif(_col(b), F.lit(0)))


def log_scale(c: str | Column) -> Column:
    """``log10(x + 1)``, to damp the long tail of player value."""
    return F.log10(_col(c) + F.lit(1.0))


def offer_amount(mean: str | Column, rate: Decimal, step: int) -> Column:
    """``ceil(mean * rate / step) * step`` computed in decimal, as BIGINT.

    Decimal arithmetic keeps exact multiples exact: a mean of 100 gives an
    offer of 10, while binary floating point would round it up to 20.
    """
    m = _col(mean).cast("decimal(30,12)")
    units = F.ceil(m * F.lit(rate) / F.lit(Decimal(step)))
    return (units * F.lit(step)).cast("bigint")


def is_missing_token(c: str | Column) -> Column:
    """True for NULL or a text token that stands for a missing value."""
    c = _col(c)
    return c.isNull() | F.lower(F.trim(c)).isin(*MISSING_TOKENS)


def parse_number(c: str | Column) -> Column:
    """Read decimal text as a finite double, NULL when it is anything else.

    The text is tested first, because a cast also takes suffixes and names
    such as ``1d`` and ``inf``.
    """
    number = F.when(_col(c).rlike(NUMBER), _col(c).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_grouped_number(c: str | Column) -> Column:
    """Read text with thousands separators (``"12,345.67"``) as a double."""
    return parse_number(F.regexp_replace(_col(c), ",", ""))
