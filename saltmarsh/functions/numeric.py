"""Exact rounding of decimal means.

``avg`` over a decimal column rounds its quotient to six places before any later ``round``, so
``round(avg(x), 2)`` can round twice (0.0049998 becomes 0.005000 and then 0.01). These helpers keep the
sum and count as exact integers and round the quotient once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scaled_sum(c: str | Column, scale: int) -> Column:
    """Aggregate: exact sum of ``c`` in units of 10^-scale, as decimal(38,0)."""
    return F.sum((_col(c) * F.lit(10**scale)).cast("decimal(38,0)"))


def round_ratio(num: Column, den: Column, half_even: bool = False) -> Column:
    """Integer ``num / den`` rounded to the nearest integer (ties away from zero, or to even).

    ``num`` and ``den`` are integral decimals or longs and ``den > 0``. NULL when ``den`` is 0.
    """
    num = num.cast("decimal(38,0)")
    den = den.cast("decimal(38,0)")
    mag = F.abs(num)
    if half_even:
        q = (mag - F.pmod(mag, den)) / den
        q = q.cast("decimal(38,0)")
        r2 = F.pmod(mag, den) * 2
        q = F.when(r2 > den, q + 1).when((r2 == den) & (F.pmod(q, F.lit(2)) == 1), q + 1).otherwise(q)
    else:
        q = ((mag * 2 + den) - F.pmod(mag * 2 + den, den * 2)) / (den * 2)
        q = q.cast("decimal(38,0)")
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed)


def exact_mean(values: str | Column, in_scale: int, out_scale: int, half_even: bool = False,
               out_type: str | None = None) -> Column:
    """Aggregate: exact mean of a decimal column with ``in_scale`` places, rounded once to ``out_scale``.

    NULL values are ignored; the result is NULL when none remain. Ties round away from zero unless
    ``half_even``. ``out_type`` defaults to ``decimal(18, out_scale)``.
    """
    v = _col(values)
    total = scaled_sum(v, in_scale)  # units of 10^-in_scale
    n = F.count(v)
    shift = in_scale - out_scale
    if shift < 0:
        raise ValueError("out_scale must not exceed in_scale")
    q = round_ratio(total, n * F.lit(10**shift), half_even=half_even)
    result = q.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-out_scale))
    return result.cast(out_type or f"decimal(18,{out_scale})")


def round_half_up(c: str | Column, scale: int, out_type: str) -> Column:
    """Round a decimal half away from zero and cast it to ``out_type``."""
    return F.round(_col(c), scale).cast(out_type)
