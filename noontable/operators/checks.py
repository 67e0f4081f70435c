"""Data quality checks for the menu history and the calorie lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import MENU_DAY_KEY
from noontable.operators.skew import broadcast_join_if_small
from noontable.sources.scratch import materialize

MENU_REQUIRED_COLUMNS = ("menu_date", "menu_id", "menu_slug")
CALORIES_REQUIRED_COLUMNS = ("menu_date", "dish", "approx_calories")


class CheckFailed(ValueError):
    """Raised when rows fail a data quality check before being written."""


def count_nulls(df: DataFrame, table_name: str, columns: tuple[str, ...]) -> DataFrame:
    """Return one row per checked column with its null count, computed in a single pass."""
    null_counts_sql = ", ".join(
        f"'{name}', count_if({name} IS NULL)" for name in columns
    )
    return (
        df.selectExpr("count(*) AS total_rows", f"map({null_counts_sql}) AS counts")
        .selectExpr("total_rows", "explode(counts) AS (column_name, null_rows)")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            "total_rows",
            "null_rows",
            "null_rows = 0 AS passed",
        )
    )


def find_untracked_slugs(menus: DataFrame, menu_types: DataFrame) -> DataFrame:
    """Return the menu slugs missing from `menu_types`. An empty result means the check passes."""
    return (
        broadcast_join_if_small(menus, menu_types, "menu_slug", "left_anti")
        .groupBy("menu_slug")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("branch_id").alias("branch_count"),
            F.min("menu_date").alias("first_date"),
            F.max("menu_date").alias("last_date"),
        )
    )


def validate_menus(menus: DataFrame, menu_types: DataFrame) -> None:
    """Raise `CheckFailed` if a required column contains nulls or a slug is not a tracked menu."""
    failure_counts = (
        broadcast_join_if_small(
            menus,
            menu_types.selectExpr("menu_slug", "true AS is_tracked"),
            "menu_slug",
            "left",
        )
        .selectExpr(
            *(
                f"count_if({name} IS NULL) AS null_{name}"
                for name in MENU_REQUIRED_COLUMNS
            ),
            "count_if(menu_slug IS NOT NULL AND is_tracked IS NULL) AS untracked_menu_slug",
        )
        .first()
    )
    failures = {
        check: row_count
        for check, row_count in failure_counts.asDict().items()
        if row_count
    }
    if failures:
        raise CheckFailed(
            f"The snapshot was not loaded. Failing rows per check: {failures}"
        )


def find_option_id_conflicts(menus: DataFrame) -> DataFrame:
    """Find duplicate option IDs within a menu-day and classify each as a name conflict, price conflict or repeat."""
    option_key = [*MENU_DAY_KEY, "option_id"]
    options = menus.filter("option_id IS NOT NULL")
    duplicates = materialize(
        options.groupBy(*option_key)
        .agg(F.count("*").alias("row_count"))
        .filter("row_count > 1")
    )

    def values_differ_sql(column: str) -> str:
        return f"(min({column}) != max({column}) OR count({column}) BETWEEN 1 AND count(*) - 1)"

    conflict_sql = f"""
        CASE WHEN {values_differ_sql("option_name")} THEN 'name'
             WHEN {values_differ_sql("option_extra_price")} OR {values_differ_sql("menu_base_price")} THEN 'price'
             ELSE 'repeat' END"""
    return (
        options.join(duplicates, option_key)
        .groupBy(*option_key, "row_count")
        .agg(
            F.count_distinct("scraped_at").alias("load_count"),
            F.expr(conflict_sql).alias("conflict"),
        )
    )
