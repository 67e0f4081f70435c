"""Reports on day-to-day menu changes.

Every window here runs over rows already aggregated to daily grain, so its size is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY, MENU_DAY_KEY
from noontable.functions.dates import from_workday_number, to_workday_number
from noontable.operators.offers import (
    menu_days,
    build_offer_calendars,
    get_offered_dishes,
)
from noontable.operators.skew import lookup_join
from noontable.sources.scratch import materialize

MENU_KEY = ["branch_id", "menu_slug"]


def _build_date_window(*partition_keys: str) -> WindowSpec:
    return Window.partitionBy(*partition_keys).orderBy("menu_date")


def find_snapshot_gaps(menus: DataFrame, branches: DataFrame) -> DataFrame:
    """Find ranges of working days without a snapshot, from each branch's first date to the table's last date.

    For a branch with no history, the gap starts on the table's first date.
    """
    # The table's first working day, and the working day after its last date.
    bounds = F.struct(
        to_workday_number(F.min("menu_date")).alias("start"),
        to_workday_number(F.date_add(F.max("menu_date"), 1)).alias("end"),
    )
    snapshot_workdays = (
        menus.select(*BRANCH_DAY_KEY)
        .distinct()
        .withColumn("workday", to_workday_number("menu_date"))
        .groupBy("branch_id")
        .agg(
            F.min("workday").alias("start"),
            F.expr(
                "sort_array(collect_list(workday) FILTER (WHERE weekday(menu_date) < 5)) AS present"
            ),
        )
    )
    # Gaps lie between consecutive boundaries: the days with a snapshot, plus a sentinel beyond each end.
    boundaries_sql = "concat(array(coalesce(start, bounds.start) - 1), coalesce(present, array()), array(bounds.end))"
    return (
        branches.select("branch_id")
        .join(snapshot_workdays, "branch_id", "left")
        .withColumn("bounds", menus.agg(bounds).scalar())
        .selectExpr("branch_id", "bounds.end", f"{boundaries_sql} AS posts")
        .selectExpr(
            "branch_id",
            "end",
            "inline(transform(posts, (post, i) -> struct(post, get(posts, i + 1) AS next)))",
        )
        .filter("next - post > 1")
        .select(
            "branch_id",
            from_workday_number(F.expr("post + 1")).alias("gap_start"),
            from_workday_number(F.expr("next - 1")).alias("gap_end"),
            F.expr("next - post - 1 AS missing_days"),
            F.expr("next = end AS is_ongoing"),
        )
    )


def compute_price_periods(menus: DataFrame) -> DataFrame:
    """Return the validity periods of each menu's base price (SCD type 2). Days without a price do not end a period."""
    date_window = _build_date_window(*MENU_KEY)
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        menu_days(menus)
        .filter("base_price IS NOT NULL")
        .withColumns(
            {
                "previous_price": F.lag("base_price").over(date_window),
                "days_left": F.count("*").over(unbounded_window)
                - F.row_number().over(date_window)
                + 1,
            }
        )
        .filter("base_price IS DISTINCT FROM previous_price")
        .select(
            *MENU_KEY,
            F.col("menu_date").alias("valid_from"),
            F.lead("menu_date").over(date_window).alias("valid_to"),
            "base_price",
            "previous_price",
            (F.col("days_left") - F.lead("days_left", 1, 0).over(date_window)).alias(
                "observed_days"
            ),
        )
    )


def find_menu_outages(menus: DataFrame) -> DataFrame:
    """Find the periods in which a listed menu was unavailable. An outage ends only on a day when it is available."""
    preceding_window = _build_date_window(*MENU_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        menu_days(menus.filter("is_available IS NOT NULL"))
        .withColumn("spell", F.count_if("is_available").over(preceding_window))
        .groupBy(*MENU_KEY, "spell")
        .agg(
            F.expr("min(menu_date) FILTER (WHERE NOT is_available) AS first_date"),
            F.expr("max(menu_date) FILTER (WHERE NOT is_available) AS last_date"),
            F.expr("count_if(NOT is_available) AS down_days"),
            F.expr("max(menu_date) FILTER (WHERE is_available) AS back_on"),
        )
        .filter("down_days > 0")
        .drop("spell")
    )


def compute_daily_changes(menus: DataFrame) -> DataFrame:
    """Return the dishes added, removed or repriced on each menu since it was last offered."""
    dishes = get_offered_dishes(menus)
    menu_window = _build_date_window(*MENU_KEY)
    dish_window = _build_date_window(*MENU_KEY, "group_name", "dish")
    menu_calendar = (
        dishes.select(*MENU_DAY_KEY)
        .distinct()
        .withColumns(
            {
                "menu_before": F.lag("menu_date").over(menu_window),
                "menu_after": F.lead("menu_date").over(menu_window),
            }
        )
    )
    offers = dishes.groupBy(*MENU_DAY_KEY, "group_name", "dish").agg(
        F.min("surcharge").alias("surcharge")
    )
    # Each offer emits two rows: a comparison with the menu's previous date and a candidate removal on its next date.
    transitions_sql = """stack(2,
        menu_date, menu_before, if(dish_before = menu_before, surcharge_before, NULL), surcharge,
        if(dish_after <=> menu_after, NULL, menu_after), menu_date, surcharge, NULL
        ) AS (menu_date, previous_date, old_extra_price, new_extra_price)"""
    return (
        lookup_join(offers, menu_calendar, MENU_DAY_KEY)
        .withColumns(
            {
                "dish_before": F.lag("menu_date").over(dish_window),
                "surcharge_before": F.lag("surcharge").over(dish_window),
                "dish_after": F.lead("menu_date").over(dish_window),
            }
        )
        .selectExpr(*MENU_KEY, "group_name", "dish", transitions_sql)
        .filter(
            "menu_date > previous_date AND old_extra_price IS DISTINCT FROM new_extra_price"
        )
        .selectExpr(
            *MENU_DAY_KEY,
            "group_name",
            "dish",
            "previous_date",
            """CASE WHEN old_extra_price IS NULL THEN 'added'
                    WHEN new_extra_price IS NULL THEN 'removed'
                    ELSE 'repriced' END AS change_kind""",
            "old_extra_price",
            "new_extra_price",
        )
    )


def compute_dish_rotation(menus: DataFrame) -> DataFrame:
    """Compute each dish's offer count, branch count and gaps in days between consecutive offers at a branch."""
    return (
        build_offer_calendars(menus)
        .selectExpr(
            "dish",
            "explode(transform(days, (day, i) -> bigint(datediff(day, get(days, i - 1))))) AS gap",
        )
        .groupBy("dish")
        .agg(
            F.count("*").alias("offer_count"),
            F.expr("count_if(gap IS NULL) AS branch_count"),
            F.avg("gap").alias("mean_gap_days"),
            # The exact median keeps one counter per distinct gap, so its state is bounded by the number of days.
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def diff_rescraped_snapshot(menus: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the per-menu changes that loading `snapshot` would make to `menus`, for branch-days present in both."""
    stored_menus = menus.join(
        materialize(snapshot.select(*BRANCH_DAY_KEY).distinct()),
        BRANCH_DAY_KEY,
        "left_semi",
    )
    combined_menus = stored_menus.withColumn("side", F.lit("old")).unionByName(
        snapshot.withColumn("side", F.lit("new"))
    )

    def build_old_new_exprs(*templates: str) -> list:
        return [
            F.expr(template.format(side=side))
            for template in templates
            for side in ("old", "new")
        ]

    # `old_available` and `new_available` are null only when that side of the diff has no row.
    option_diffs = combined_menus.groupBy(*MENU_DAY_KEY, "option_id").agg(
        *build_old_new_exprs(
            "min(menu_base_price) FILTER (WHERE side = '{side}') AS {side}_price",
            "bool_or(is_available IS TRUE) FILTER (WHERE side = '{side}') AS {side}_available",
        )
    )
    menu_diffs = option_diffs.groupBy(*MENU_DAY_KEY).agg(
        *build_old_new_exprs(
            "min({side}_price) AS {side}_price",
            "bool_or({side}_available) AS {side}_available",
        ),
        F.expr(
            "count(option_id) FILTER (WHERE old_available IS NULL) AS options_added"
        ),
        F.expr(
            "count(option_id) FILTER (WHERE new_available IS NULL) AS options_removed"
        ),
    )
    change_kind_sql = """
        CASE WHEN old_available IS NULL THEN 'added'
             WHEN new_available IS NULL THEN 'removed'
             WHEN old_price <=> new_price AND old_available = new_available
                  AND options_added + options_removed = 0 THEN 'same'
             ELSE 'changed' END AS change_kind"""
    return (
        menu_diffs.withColumn(
            "stored_menus",
            F.count("old_available").over(Window.partitionBy(*BRANCH_DAY_KEY)),
        )
        .filter("stored_menus > 0")
        .selectExpr(
            *MENU_DAY_KEY, change_kind_sql, *menu_diffs.columns[len(MENU_DAY_KEY) :]
        )
    )
