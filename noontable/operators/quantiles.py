"""Compute exact quantiles from a histogram.

Prices and delays have low cardinality regardless of row count. Pre-aggregating by value means the window
processes one row per value, so a heavily skewed group costs no more than any other.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(histogram: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Add the cumulative frequency (`last_rank`) and group total (`value_count`) to a histogram.

    The histogram must have the columns `keys`, `value_col` and `frequency`. Null values are not counted.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    non_null_count = F.expr(f"sum(if({value_col} IS NULL, 0, frequency))")
    return histogram.withColumns(
        {
            "last_rank": non_null_count.over(
                ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "value_count": non_null_count.over(
                ordered_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )


def _value_at_rank(value_col: str, rank_sql: str) -> Column:
    return F.expr(f"min({value_col}) FILTER (WHERE last_rank >= {rank_sql})")


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate `with_ranks` rows to the smallest value with at least `fraction` of the group at or below it."""
    return _value_at_rank(value_col, f"{fraction} * value_count")


def median(value_col: str) -> Column:
    """Aggregate `with_ranks` rows to their median, averaging the two middle values for an even count."""
    return (
        _value_at_rank(value_col, "(value_count + 1) DIV 2")
        + _value_at_rank(value_col, "value_count DIV 2 + 1")
    ) / 2
