"""Column-level building blocks.

All of these return ``pyspark.sql.Column`` expressions built from Spark
built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C to U+001F.  Category tokens and location text
# are trimmed with exactly this set.
PYTHON_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Quadrant labels of the quality/popularity map, as the dashboard shows them.
HIGH_HIGH = "High Q / High Pop"
OPPORTUNITY = "High Q / Low Pop (Oportunidad)"
LOW_HIGH = "Low Q / High Pop"
LOW_LOW = "Low Q / Low Pop"
QUADRANT_LABELS = (HIGH_HIGH, OPPORTUNITY, LOW_HIGH, LOW_LOW)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null, so that aggregates skip it as a missing value."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def first_non_null(c: str | Column, order_by: str | Column) -> Column:
    """Aggregate: the value of ``c`` on the earliest row (by ``order_by``) where it is not null.

    ``min_by`` skips rows whose ordering is null, so masking the ordering on
    null values makes the result the first *non-null* value, deterministically,
    whatever the shuffle order.
    """
    c = _col(c)
    return F.min_by(c, F.when(c.isNotNull(), _col(order_by)))


def min_max(x: str | Column, lo: str | Column, hi: str | Column) -> Column:
    """Scale ``x`` from [lo, hi] to [0, 1]; null when ``x`` is null or the range is empty."""
    x, lo, hi = _col(x), _col(lo), _col(hi)
    return F.when(hi > lo, (x - lo) / (hi - lo))


def quadrant(quality: str | Column, popularity: str | Column, threshold: float = 0.5) -> Column:
    """Quality/popularity quadrant label; exactly ``threshold`` counts as high, null as low."""
    q, p = _col(quality), _col(popularity)
    return (
        F.when((q >= threshold) & (p >= threshold), F.lit(HIGH_HIGH))
        .when((q >= threshold) & (p < threshold), F.lit(OPPORTUNITY))
        .when((q < threshold) & (p >= threshold), F.lit(LOW_HIGH))
        .otherwise(F.lit(LOW_LOW))
    )


def strip_whitespace(c: str | Column) -> Column:
    """Trim leading and trailing Unicode white space (the set Python's str.strip uses)."""
    return F.btrim(_col(c), F.lit(PYTHON_WHITESPACE))


def category_tokens(c: str | Column, null_label: str | None = "None") -> Column:
    """Array of category tokens: split at every comma, each token trimmed.

    Empty and repeated tokens are kept.  A null list becomes ``[null_label]``;
    with ``null_label=None`` it stays null, so exploding it yields no rows.
    """
    c = _col(c)
    text = F.coalesce(c, F.lit(null_label)) if null_label is not None else c
    return F.transform(F.split(text, ",", -1), strip_whitespace)


def round_half_even(x: str | Column, decimals: int = 2) -> Column:
    """Round by scaling, ``rint`` (ties to even) and scaling back, like NumPy's round."""
    scale = float(10**decimals)
    return F.rint(_col(x) * scale) / scale


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a zone-less timestamp, as a date."""
    return F.trunc(_col(ts).cast("date"), "month")


# The same white-space set as a DuckDB expression, for the reference SQL of the tests.
WHITESPACE_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in PYTHON_WHITESPACE) + ")"
