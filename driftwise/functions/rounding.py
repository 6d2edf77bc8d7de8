"""Exact half-up ratios and the PSI term."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to both shares inside the logarithm so empty classes stay finite.
PSI_EPSILON = 1e-10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(n: Column | str, total: Column | str, places: int = 5) -> Column:
    """``round(n / total, places)`` rounded half up on the exact rational.

    Integer arithmetic keeps the binary error of ``n / total`` from deciding a
    tie: ``floor((2 * n * 10^p + total) / (2 * total)) / 10^p``. NULL when the
    total is 0.
    """
    scale = 10**places
    n, total = _col(n).cast("bigint"), _col(total).cast("bigint")
    numerator = n * F.lit(2 * scale) + total
    denominator = total * F.lit(2)
    # exact floor division: the difference is a multiple of the denominator
    quotient = F.round((numerator - F.pmod(numerator, denominator)) / denominator).cast("bigint")
    return F.when(denominator != 0, quotient.cast("double") / F.lit(float(scale)))


def psi_term(actual: Column | str, expected: Column | str, places: int = 4) -> Column:
    """``round((a - e) * ln((a + eps) / (e + eps)), places)``, half up."""
    a, e = _col(actual), _col(expected)
    return F.round((a - e) * F.log((a + F.lit(PSI_EPSILON)) / (e + F.lit(PSI_EPSILON))), places)


def sum_rounded(c: Column | str, places: int = 4) -> Column:
    """Exact decimal sum of already rounded terms, rounded half up, as double."""
    return F.round(F.sum(_col(c).cast(f"decimal(30,{places})")), places).cast("double")
