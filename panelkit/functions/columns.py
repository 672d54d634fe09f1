"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VALUE_TYPE = "decimal(12,3)"
DIFF_TYPE = "decimal(13,3)"
WIDE = "decimal(38,0)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value(value: str = "value") -> Column:
    """Value of a key after collapsing its copies.

    Identical copies count once; copies that differ (NULL counting as a value)
    give NULL.
    """
    v = F.col(value)
    same = (F.min(v) == F.max(v)) & (F.count(v) == F.count(F.lit(1)))
    return F.when(same, F.min(v)).cast(VALUE_TYPE)


def mean_of(total: Column, count: Column) -> Column:
    """Exact decimal mean ``total / count``; NULL when ``count`` is 0.

    Sums of decimals are exact, so equal means compare equal however the
    values were grouped or ordered. The total is first brought to
    decimal(22,3) (room for 10^10 values of the largest magnitude), so the
    quotient keeps 19 decimals whatever the nesting of sums before it.
    """
    return F.try_divide(total.cast("decimal(22,3)"), count.cast("decimal(20,0)"))


def as_double(c: Column) -> Column:
    return c.cast("double")


def unscaled(c: Column, scale: int = 3) -> Column:
    """A decimal with ``scale`` digits as an exact integer (decimal(38,0))."""
    return (c * F.lit(10 ** scale)).cast(WIDE)


def round_ratio(num: Column, den: Column, multiplier: int, digits: int) -> Column:
    """``round(num / den * multiplier, digits)``, half away from zero, exactly.

    ``num`` and ``den`` are exact integers (decimal(38,0)); the quotient is
    rounded once from the exact rational, never from a rounded quotient.
    NULL when either side is NULL or ``den`` is 0.
    """
    a = F.abs(num) * F.lit(multiplier * 10 ** digits).cast("decimal(20,0)")
    b = F.abs(den)
    quotient = _int_div(a * 2 + b, b * 2)
    sign = (F.signum(num) * F.signum(den)).cast("decimal(2,0)")
    scaled = (quotient * sign).cast(WIDE)
    result = scaled / F.lit(10 ** digits).cast("decimal(20,0)")
    return F.when((den != 0) & num.isNotNull(), result.cast(f"decimal(38,{digits})"))


def _int_div(a: Column, b: Column) -> Column:
    """Exact integral quotient of two non-negative decimal integers.

    Decimal division rounds to nearest, so its floor can exceed the true
    quotient by one when the exact value lies just under an integer.
    """
    approx = F.floor(a / b).cast(WIDE)
    return F.when(approx * b > a, approx - 1).otherwise(approx).cast(WIDE)


def decimal_change_percent(start: Column, end: Column, digits: int) -> Column:
    """Percent change of two decimal(12,3) values, rounded half away from zero."""
    num = unscaled(end) - unscaled(start)
    return round_ratio(num, unscaled(start), 100, digits)


def signed(value: Column, higher_is_better: Column) -> Column:
    """A sort key where smaller is better: the value, negated when higher is better."""
    return F.when(higher_is_better, -value).otherwise(value)


def better_key(value: Column, higher_is_better: Column) -> Column:
    """A sort key where larger is better: negated when lower is better."""
    return F.when(higher_is_better, value).otherwise(-value)


def fixed_text(x: Column, digits: int) -> Column:
    """Number written with exactly ``digits`` decimals, a point and no grouping."""
    return F.round(x, digits).cast(f"decimal(38,{digits})").cast("string")


def signed_fixed_text(x: Column, digits: int) -> Column:
    """As ``fixed_text`` with '+' before a positive rounded value."""
    rounded = F.round(x, digits).cast(f"decimal(38,{digits})")
    text = rounded.cast("string")
    return F.when(rounded > 0, F.concat(F.lit("+"), text)).otherwise(text)


def ordinal(n: Column) -> Column:
    """English ordinal of a positive integer: 1st, 2nd, 3rd, 4th, 11th, 21st."""
    tens = n % 100
    units = n % 10
    suffix = (
        F.when((tens >= 11) & (tens <= 13), F.lit("th"))
        .when(units == 1, F.lit("st"))
        .when(units == 2, F.lit("nd"))
        .when(units == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(n.cast("string"), suffix)


def direction_status(x: Column, higher_is_better: Column) -> Column:
    """'good', 'bad' or 'neutral' for a signed difference, by direction."""
    return (
        F.when(x.isNull() | higher_is_better.isNull(), F.lit(None).cast("string"))
        .when(x == 0, F.lit("neutral"))
        .when((x > 0) == higher_is_better, F.lit("good"))
        .otherwise(F.lit("bad"))
    )


def arrow(x: Column, up_when_positive_only: bool = True) -> Column:
    """Arrow for a change: '↑' or '↓'; NULL when ``x`` is NULL."""
    if up_when_positive_only:
        return F.when(x.isNull(), F.lit(None)).when(x > 0, F.lit("↑")).otherwise(F.lit("↓"))
    return F.when(x.isNull(), F.lit(None)).when(x < 0, F.lit("↓")).otherwise(F.lit("↑"))


def selected_value(c: Column, default=None) -> Column:
    """Aggregate: the column's value when the group holds exactly one, else ``default``.

    NULL counts as a value, so a group holding NULL and one other value has
    two.
    """
    n = F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
    fallback = F.lit(default) if not isinstance(default, Column) else default
    return F.when(n == 1, F.max(c)).otherwise(fallback)
