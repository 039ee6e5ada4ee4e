"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from corate.functions.numeric import (
    exact_sum,
    is_finite,
    safe_ratio,
)

__all__ = [
    "exact_sum",
    "is_finite",
    "safe_ratio",
]
