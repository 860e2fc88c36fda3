"""Exact numeric helpers.

Prices and amounts are two-place decimals stored as doubles.  Averages and
deviations that are reported rounded are computed from integer cents so the
rounding is exact (half away from zero) instead of depending on how a double
sum happened to accumulate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"


def cents(value: Column | str, places: int = 2) -> Column:
    """An amount as a whole number of units of its last of ``places`` decimal
    places, hundredths by default; further places are rounded away."""
    return F.round((F.col(value) if isinstance(value, str) else value) * 10**places).cast("long")


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` must be integral and ``den`` positive.  The quotient is formed as
    ``floor((2*|num|*10^scale + den) / (2*den))`` in 38-digit decimals, so no
    intermediate rounding can move a value across a rounding boundary.
    """
    n = num.cast(EXACT)
    d = den.cast(EXACT)
    p = 10**scale
    top = F.abs(n) * F.lit(2 * p).cast(EXACT) + d
    bottom = d * F.lit(2).cast(EXACT)
    q = ((top - F.pmod(top, bottom)) / bottom).cast("long")
    return F.when(d > 0, F.signum(n) * q / F.lit(float(p)))


def fahrenheit_from_tenths(tenths: Column) -> Column:
    """Tenths of a degree Celsius to degrees Fahrenheit, exact to 2 places:
    ``t * 0.1 * 9 / 5 + 32 = (18 * t + 3200) / 100``."""
    return F.round((tenths.cast("long") * 18 + 3200) / F.lit(100.0), 2)


def pearson_from_sums(
    n: Column, sx: Column, sy: Column, sxy: Column, sxx: Column, syy: Column
) -> Column:
    """Pearson correlation from exact integer sums; NULL when either side has
    zero variance.  ``n*Sxy - Sx*Sy`` and the variance numerators are exact
    integers, so a constant series gives exactly zero; the result stays within
    [-1, 1]."""
    cov = n.cast(EXACT) * sxy - sx * sy
    vx = n.cast(EXACT) * sxx - sx * sx
    vy = n.cast(EXACT) * syy - sy * sy
    return F.when(
        (vx > 0) & (vy > 0),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))),
    )
