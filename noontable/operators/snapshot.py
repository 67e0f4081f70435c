"""Build the daily menu snapshot from parsed pages.

A run is one scrape of one branch: a landing page plus one product page per menu. Pages fetched more than
once in a run are deduplicated to the latest attempt. The functions take the output of `pages.parse_pages`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY, SCRAPE_RUN_KEY
from noontable.functions.numbers import lira_amount, plain_integer
from noontable.operators.pages import group_choose, option_extra_price
from noontable.operators.skew import first_per_key, broadcast_join_if_small

RUN_MENU_KEY = [*SCRAPE_RUN_KEY, "menu_slug"]


def target_cards(pages: DataFrame, menu_types: DataFrame) -> DataFrame:
    """Return each run's tracked menu cards with their id and base price, keeping the last card per slug."""
    landing_pages = first_per_key(
        pages.filter("page_kind = 'landing'"), SCRAPE_RUN_KEY, F.desc("capture_id")
    )
    cards = (
        landing_pages.filter("usable")
        .selectExpr(*SCRAPE_RUN_KEY, "inline(cards)")
        .withColumn(
            "menu_slug",
            F.expr("substring_index(trim(TRAILING '/' FROM href), '/', -1)"),
        )
    )
    tracked_cards = broadcast_join_if_small(cards, menu_types, "menu_slug", "left_semi")
    return first_per_key(tracked_cards, RUN_MENU_KEY, F.desc("card_position")).select(
        *RUN_MENU_KEY,
        plain_integer("product_id").alias("menu_id"),
        "menu_name",
        "menu_description",
        lira_amount("card_text").alias("menu_base_price"),
    )


def get_listed_menus(pages: DataFrame, menu_types: DataFrame) -> DataFrame:
    """Left join the tracked menu cards to their product pages. Page columns are null if the page is missing."""
    product_pages = first_per_key(
        pages.filter("page_kind = 'product'"), RUN_MENU_KEY, F.desc("capture_id")
    )
    return target_cards(pages, menu_types).join(
        product_pages.drop("page_kind", "cards"), RUN_MENU_KEY, "left"
    )


def with_availability(menus: DataFrame) -> DataFrame:
    """Add `status` to the output of `get_listed_menus`. The site redirects requests for unavailable menus."""
    status_sql = """
        CASE WHEN usable IS NOT TRUE THEN 'no_page'
             WHEN contains(final_url, '/product/' || menu_slug) IS NOT TRUE THEN 'redirected'
             WHEN size(groups) = 0 THEN 'no_groups'
             ELSE 'available' END"""
    return menus.withColumn("status", F.expr(status_sql))


def validate_runs(pages: DataFrame, menus: DataFrame, branches: DataFrame) -> DataFrame:
    """Return one row per run, with `status` set to 'ok' or the first rejection reason.

    `pages` must include the branch check, and `menus` is the output of `get_listed_menus` for those pages.
    """
    page_stats = pages.groupBy(*SCRAPE_RUN_KEY).agg(
        F.expr("count(*) AS page_count"),
        F.expr(
            "max_by(usable, capture_id) FILTER (WHERE page_kind = 'landing') AS has_landing"
        ),
        F.expr(
            "max_by(shows_branch, capture_id) FILTER (WHERE page_kind = 'landing') AS shows_branch"
        ),
    )
    menu_stats = menus.groupBy(*SCRAPE_RUN_KEY).agg(
        F.expr("count(*) AS card_count"),
        F.expr("bool_or(menu_id IS NULL) AS lacks_id"),
        F.expr("bool_or(usable IS NOT TRUE) AS lacks_page"),
    )
    return (
        page_stats.join(menu_stats, SCRAPE_RUN_KEY, "left")
        .join(branches.selectExpr("branch_id", "true AS is_known"), "branch_id", "left")
        .selectExpr(
            *SCRAPE_RUN_KEY,
            """CASE WHEN is_known IS NULL THEN 'unknown_branch'
                    WHEN has_landing IS NOT TRUE THEN 'bad_landing'
                    WHEN shows_branch IS NOT TRUE THEN 'wrong_branch'
                    WHEN card_count IS NULL THEN 'no_menus'
                    WHEN lacks_id THEN 'bad_menu_id'
                    WHEN lacks_page THEN 'bad_product'
                    ELSE 'ok' END AS status""",
            "page_count",
            "coalesce(card_count, 0) AS card_count",
        )
    )


def load_status(runs: DataFrame) -> DataFrame:
    """Return each branch-day's `status`: 'ok' if any run passed `validate_runs`, else the latest rejection reason."""
    return runs.groupBy(*BRANCH_DAY_KEY).agg(
        F.expr("max_by(status, struct(status = 'ok', scraped_at)) AS status")
    )


def build_snapshot_rows(
    pages: DataFrame, menus: DataFrame, runs: DataFrame, branches: DataFrame
) -> DataFrame:
    """Build the snapshot from each branch-day's latest valid run.

    An available menu yields one row per option. An unavailable one yields a placeholder row with no group or option.
    `menus` is the output of `get_listed_menus` without `groups`, which is joined from `pages` for the selected runs only.
    """
    latest_valid_runs = (
        runs.filter("status = 'ok'")
        .groupBy(*BRANCH_DAY_KEY)
        .agg(F.max("scraped_at").alias("scraped_at"))
    )
    is_available = F.col("is_available")
    return (
        with_availability(
            menus.join(latest_valid_runs, SCRAPE_RUN_KEY, "left_semi").join(
                pages.select("capture_id", "groups"), "capture_id"
            )
        )
        .join(branches.select("branch_id", "base_url"), "branch_id")
        .selectExpr("*", "status = 'available' AS is_available")
        .selectExpr("*", "inline_outer(if(is_available, groups, NULL))")
        .filter("NOT is_available OR size(options) > 0")
        .withColumn("group_choose", F.when(is_available, group_choose()))
        .selectExpr("*", "inline_outer(options)")
        .withColumn("option_extra_price", F.when(is_available, option_extra_price()))
        .selectExpr(
            *BRANCH_DAY_KEY,
            "menu_id",
            "menu_slug",
            "menu_name",
            "menu_description",
            "menu_base_price",
            "base_url || '/product/' || menu_slug AS menu_url",
            "is_available",
            "group_index",
            "group_name",
            "group_rule",
            "group_choose",
            "group_required",
            "option_id",
            "option_name",
            "option_type",
            "option_extra_price",
            "scraped_at",
        )
    )
