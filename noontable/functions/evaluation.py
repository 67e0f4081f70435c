"""Helpers to avoid repeated evaluation of expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(sql: str) -> Column:
    """Evaluate an expensive expression exactly once per row.

    The optimizer inlines a regular column expression into the filters and lambdas that reference it.
    Wrapping the expression in a generator prevents this.
    """
    return F.expr(f"explode(array({sql}))")
