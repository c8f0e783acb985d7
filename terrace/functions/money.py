"""Exact sums and means of monetary amounts stored as doubles.

Floating-point sums depend on row order, so a mean that falls on half a cent can round either way.
Summing high-precision decimals is exact but several times slower than the underlying scan. Instead,
each amount is cast to ``decimal(38,18)`` and split into eight-digit groups (limbs), and a *total*
is a struct holding the integer sum of each limb. A typical fare fits in the cents limb alone and
takes a fast path that skips the decimal cast.

Only values the decimal cannot represent (NaN, infinities, magnitudes of 1e20 or more) are summed as
doubles, in the ``beyond`` field. Totals merge losslessly, so they can be rolled up, windowed and
stored as streaming state, then rounded once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Limb name -> base-10 exponent of its least significant digit.
_LIMB_EXPONENTS = {"finest": -18, "fine": -10, "cents": -2, "large": 6, "largest": 14}

# Compute the mean from a total and a count in separate steps, so that no step is evaluated twice. The total is
# truncated towards zero to half cents, since lower-order digits cannot affect rounding.
_HALF_CENT = 5 * 10**15
_MEAN_SQL_STEPS = (
    """s -> struct(s.n, s.total.beyond,
        (cast(coalesce(s.total.largest, 0) AS decimal(19,0)) * 100000000 + coalesce(s.total.large, 0))
            * 100000000 + s.total.cents AS cents,
        cast(coalesce(s.total.fine, 0) AS decimal(19,0)) * 100000000 + coalesce(s.total.finest, 0) AS rest)""",
    f"""s -> struct(s.n, s.beyond, pmod(s.rest, {_HALF_CENT}) > 0 AS inexact,
        2 * s.cents + div(s.rest - pmod(s.rest, {_HALF_CENT}), {_HALF_CENT}) AS halves)""",
    "s -> struct(s.n, s.beyond, if(s.halves < 0, s.halves + int(s.inexact) - s.n, s.halves + s.n) AS nudged)",
    "s -> double((s.nudged - s.nudged % (2 * s.n)) / (200 * s.n)) + coalesce(s.beyond, 0) / s.n",
)


def _limb_sql(amount: str, exponent: int) -> str:
    as_decimal = f"try_cast({amount} AS decimal(38,18))"
    cents = f"rint({amount} * 100)"
    low_digits = (
        as_decimal
        if exponent == _LIMB_EXPONENTS["largest"]
        else f"{as_decimal} % {10.0 ** (exponent + 8):.{max(-exponent - 8, 0)}f}BD"
    )
    limb = f"div({low_digits}, {10.0**exponent:.{max(-exponent, 0)}f}BD)"
    fits_cents_limb = f"abs({cents}) < 1e8 AND {cents} / 100 = {amount}"
    if exponent == _LIMB_EXPONENTS["cents"]:
        return f"CASE WHEN {fits_cents_limb} THEN bigint({cents}) WHEN abs({amount}) >= 1e20 THEN 0 ELSE {limb} END"
    return f"if({fits_cents_limb}, NULL, {limb})"


def exact_total(amount: str) -> Column:
    """Aggregate a double column or SQL expression into a total struct, ignoring nulls."""
    sums = ", ".join(
        f"sum({_limb_sql(f'({amount})', exponent)}) AS {name}"
        for name, exponent in _LIMB_EXPONENTS.items()
    )
    return F.expr(
        f"struct({sums}, sum(if(abs({amount}) < 1e20, NULL, {amount})) AS beyond)"
    )


def merge_totals(total: Column, window: WindowSpec | None = None) -> Column:
    """Sum total structs field by field, as an aggregate or over a window."""
    sums = {field: F.sum(total[field]) for field in (*_LIMB_EXPONENTS, "beyond")}
    return F.struct(
        *(
            (agg if window is None else agg.over(window)).alias(field)
            for field, agg in sums.items()
        )
    )


def rounded_mean(total: Column, count: Column) -> Column:
    """Divide a total by ``count``, rounding half-up to cents. NaN propagates; an empty total returns null."""
    state = F.array(
        F.struct(total.alias("total"), F.when(count != 0, count).alias("n"))
    )
    for step in _MEAN_SQL_STEPS:
        state = F.call_function("transform", state, F.expr(step))
    return state[0]


def rounded_total(total: Column) -> Column:
    """Convert a total to a double, rounding half-up to cents. NaN propagates; an empty total returns null."""
    return rounded_mean(total, F.lit(1))


def money_sum(amount: str) -> Column:
    """Compute the exact sum of a double column or SQL expression, rounded half-up to cents."""
    return rounded_total(exact_total(amount))
