"""Survey sample size (Cochran's formula with the finite population correction)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided normal quantiles for the supported confidence levels, in percent.
Z_SCORES = {90: 1.645, 95: 1.96, 99: 2.576}

# Worst-case proportion: it maximises p * (1 - p).
WORST_CASE_PROPORTION = 0.5


def initial_sample_size(confidence: int = 95, margin: float = 5) -> float:
    """``n0 = z^2 * p * (1 - p) / (margin / 100)^2`` for an infinite population."""
    if confidence not in Z_SCORES:
        raise ValueError(f"confidence must be one of {sorted(Z_SCORES)}, got {confidence!r}")
    if not 0 < margin < 100:
        raise ValueError(f"margin must lie strictly between 0 and 100 percent, got {margin!r}")
    z = Z_SCORES[confidence]
    p = WORST_CASE_PROPORTION
    return (z**2) * p * (1 - p) / ((margin / 100) ** 2)


def sample_size_column(population: Column | str, confidence: int = 95, margin: float = 5) -> Column:
    """``ceil(n0 / (1 + (n0 - 1) / N))`` in double precision; 0 for an empty population."""
    n0 = initial_sample_size(confidence, margin)
    pop = (F.col(population) if isinstance(population, str) else population).cast("double")
    size = F.ceil(F.lit(n0) / (F.lit(1.0) + (F.lit(n0) - F.lit(1.0)) / pop))
    return F.when(pop > 0, size).otherwise(F.lit(0)).cast("bigint")
