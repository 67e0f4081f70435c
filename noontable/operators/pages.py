"""Parse captured pages into cards, option groups and options."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.domain import BREAD_GROUP, SCRAPE_RUN_KEY
from noontable.functions.markup import extract_cards, extract_option_groups
from noontable.functions.numbers import plain_count, plain_decimal
from noontable.operators.skew import is_broadcastable
from noontable.session import limit_arrow_batches


def with_branch_check(captures: DataFrame, branches: DataFrame) -> DataFrame:
    """Add `shows_branch`, which indicates whether a landing page's raw HTML contains its branch token.

    If `branches` can be broadcast, this takes one scan and no shuffle. Otherwise only the landing pages
    are joined, so the product pages, which make up most of the data, are still not shuffled.
    """

    def add_shows_branch(pages: DataFrame, tokens: DataFrame) -> DataFrame:
        shows_branch_sql = "if(page_kind = 'landing', contains(html, branch_token), NULL) AS shows_branch"
        return pages.join(tokens, "branch_id", "left").selectExpr(
            *captures.columns, shows_branch_sql
        )

    tokens = branches.select("branch_id", "branch_token")
    if is_broadcastable(branches):
        return add_shows_branch(captures, F.broadcast(tokens))
    landing_pages = add_shows_branch(captures.filter("page_kind = 'landing'"), tokens)
    return landing_pages.unionByName(
        captures.filter("page_kind != 'landing'"), allowMissingColumns=True
    )


def find_wrong_branch_pages(captures: DataFrame, branches: DataFrame) -> DataFrame:
    """Return the landing pages, including retries, that have no HTTP error but lack their branch token."""
    return (
        with_branch_check(captures, branches)
        .filter("http_status < 400 AND NOT shows_branch")
        .select("capture_id", *SCRAPE_RUN_KEY, "final_url")
    )


def parse_pages(captures: DataFrame) -> DataFrame:
    """Replace each capture's HTML and status with `usable`, `cards` and `groups`, excluding the bread group.

    Pages are parsed in the scan stage, so later shuffles carry only the extracted fields. Arrow batches
    sent to Python are limited to a few megabytes; see `limit_arrow_batches`.
    """
    limit_arrow_batches(captures.sparkSession)
    return (
        captures.withColumns(
            {
                "usable": F.expr(
                    "html IS NOT NULL AND coalesce(http_status < 400, false)"
                ),
                "cards": extract_cards(F.expr("if(page_kind = 'landing', html, NULL)")),
                "groups": extract_option_groups(
                    F.expr("if(page_kind = 'product', html, NULL)")
                ),
            }
        )
        .withColumn(
            "groups", F.expr(f"filter(groups, g -> g.group_name != '{BREAD_GROUP}')")
        )
        .drop("html", "http_status")
    )


def group_choose() -> Column:
    """Parse the number of options to pick from a group, defaulting to 1 if it is not a plain count."""
    return F.coalesce(plain_count("choose"), F.lit(1))


def option_extra_price() -> Column:
    """Parse an option's surcharge, defaulting to 0 if it is not a plain decimal number."""
    return F.coalesce(plain_decimal("price"), F.lit(0.0))


def _explode_page_column(
    captures: DataFrame, page_kind: str, array_col: str, position_col: str
) -> DataFrame:
    # Use an outer generator so the optimizer does not infer a size filter that would parse each page again.
    pages = parse_pages(captures.filter(F.col("page_kind") == page_kind))
    return pages.select("capture_id", F.inline_outer(array_col)).filter(
        f"{position_col} IS NOT NULL"
    )


def extract_menu_cards(captures: DataFrame) -> DataFrame:
    """Return one row per product card on each landing page."""
    return _explode_page_column(captures, "landing", "cards", "card_position")


def option_groups(captures: DataFrame) -> DataFrame:
    """Return one row per option group on each product page. The bread group is dropped after indexing."""
    return _explode_page_column(captures, "product", "groups", "group_index").select(
        "capture_id",
        "group_index",
        "group_name",
        "group_rule",
        group_choose().alias("group_choose"),
        "group_required",
        F.expr("bigint(size(options)) AS option_count"),
    )


def extract_menu_options(captures: DataFrame) -> DataFrame:
    """Return one row per selectable option, free or paid, on each product page."""
    return (
        _explode_page_column(captures, "product", "groups", "group_index")
        .selectExpr(
            "capture_id", "group_index", "posexplode(options) AS (offset, option)"
        )
        .selectExpr(
            "capture_id", "group_index", "offset + 1L AS option_position", "option.*"
        )
        .withColumn("option_extra_price", option_extra_price())
        .drop("price")
    )
