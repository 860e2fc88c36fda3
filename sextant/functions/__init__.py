"""Column-expression helpers used inside the operators; all are built-in
Spark SQL expressions, so they stay inside whole-stage code generation."""

from sextant.functions.numeric import (
    cents,
    fahrenheit_from_tenths,
    half_up_ratio,
    pearson_from_sums,
)
from sextant.functions.text import log_fields

__all__ = [
    "cents",
    "fahrenheit_from_tenths",
    "half_up_ratio",
    "log_fields",
    "pearson_from_sums",
]
