"""Column expressions shared by the operators."""

from driftwise.functions.dates import month_start, utc_date, utc_month_start, yyyymm
from driftwise.functions.rounding import psi_term, ratio_half_up, sum_rounded
from driftwise.functions.sizing import Z_SCORES, initial_sample_size, sample_size_column
from driftwise.functions.text import edge_text, value_text

__all__ = [
    "Z_SCORES",
    "edge_text",
    "initial_sample_size",
    "month_start",
    "psi_term",
    "ratio_half_up",
    "sample_size_column",
    "sum_rounded",
    "utc_date",
    "utc_month_start",
    "value_text",
    "yyyymm",
]
