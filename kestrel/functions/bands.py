"""Tolerance-band predicate: ``target - tol <= x <= target + tol``, both bounds included.

The bounds are computed once in double precision and compared directly, which
is not the same as ``abs(x - target) <= tol``: for target 1.1 and x 0.1 the
difference rounds to just over 1, and the reading is outside the band.  Null
and NaN never match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_band(x: Column, target: float | Column, tol: float | Column) -> Column:
    target = target if isinstance(target, Column) else F.lit(float(target))
    tol = tol if isinstance(tol, Column) else F.lit(float(tol))
    lo = target - tol
    hi = target + tol
    return F.coalesce((x >= lo) & (x <= hi) & ~F.isnan(x), F.lit(False))
