"""Value predicates and bounds for flow readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest magnitude the clean table stores (a NUMERIC(10, 3) column).
CLAMP_BOUND = 9999999.999

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a present number that is neither NaN nor infinite; never NULL."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.lit(False))


def finite_or_null(c) -> Column:
    """The value when finite, else NULL (NaN and infinities count as missing)."""
    c = _col(c)
    return F.when(is_finite(c), c)


def clamp(c, bound: float = CLAMP_BOUND) -> Column:
    """Limit to [-bound, bound]; NULL and NaN pass unchanged.

    Spark orders NaN above every number, so NaN is tested first rather than
    relying on ``least``/``greatest``, which would turn it into a bound.
    """
    c = _col(c)
    return (F.when(c.isNull() | F.isnan(c), c)
            .when(c > F.lit(bound), F.lit(bound))
            .when(c < F.lit(-bound), F.lit(-bound))
            .otherwise(c))
