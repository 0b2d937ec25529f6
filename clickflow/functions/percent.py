"""Exact percentages, rounded half up, as fixed-point decimals.

Completeness statuses compare the rounded value, so the rounding must be exact:
hundredths of a percent are computed in integers as
``(20000 * part + whole) div (2 * whole)``, which is ``100 * part / whole``
rounded half up to two places.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_half_up(part: Column, whole: Column, type_name: str = "decimal(5,2)") -> Column:
    """``100 * part / whole`` rounded half up to 2 places; NULL when whole is 0 or NULL."""
    numerator = (part * F.lit(20000) + whole).cast("long")
    denominator = (whole * F.lit(2)).cast("long")
    # exact integer division: the difference is a multiple of the denominator
    hundredths = F.when(
        whole > 0,
        ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long"),
    )
    return (hundredths.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(type_name)


def fraction_as_pct_text(fraction: Column) -> Column:
    """A 0-to-1 fraction as percent text with two decimals, half up: 0.01337 -> '1.34%'."""
    scaled = (fraction.cast("decimal(38,18)") * F.lit(100)).cast("decimal(20,2)")
    return F.concat(scaled.cast("string"), F.lit("%"))
