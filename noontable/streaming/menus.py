"""Incrementally update the menu table and the calorie lookup from incoming pages and snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from noontable.domain import BRANCH_DAY_KEY
from noontable.functions.calorie_rules import RULES, RuleBook
from noontable.functions.markup import CARDS_TYPE, GROUPS_TYPE
from noontable.operators.calories import (
    build_dish_catalog,
    estimate_calories,
    merge_calorie_estimates,
)
from noontable.plans.menus import (
    build_scrape_from_pages,
    parse_and_check_pages,
    write_scrape,
)
from noontable.sources.datasets import repartition_captures
from noontable.sources.scratch import materialize
from noontable.sources.store import Store
from noontable.streaming.runner import start

PARSED_PAGES_SCHEMA = f"""
    capture_id bigint, branch_id bigint, menu_date date, scraped_at timestamp, page_kind string,
    menu_slug string, final_url string, usable boolean, shows_branch boolean,
    cards {CARDS_TYPE}, groups {GROUPS_TYPE}"""


def start_snapshot_ingest(
    store: Store,
    captures: DataFrame,
    branches: DataFrame,
    menu_types: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Write the latest valid scrape run per branch and day to `store.menus`, regardless of page arrival order.

    Each page is parsed once and stored in a table. A batch revalidates only the branch-days it has pages for.
    A late retry can invalidate a run, in which case the day falls back to an older run or is cleared.
    """
    parsed_pages_table = store.table("parsed_pages", PARSED_PAGES_SCHEMA, "menu_date")

    def write_batch(batch_df: DataFrame) -> None:
        incoming_df, batch_days = parsed_pages_table.pin(
            parse_and_check_pages(repartition_captures(batch_df), branches)
        )
        parsed_pages_table.insert_missing(incoming_df, ["capture_id"], batch_days)
        affected_keys_df = materialize(incoming_df.select(*BRANCH_DAY_KEY).distinct())
        pages_df = parsed_pages_table.read(batch_days).join(
            affected_keys_df, BRANCH_DAY_KEY, "left_semi"
        )
        write_scrape(
            store,
            build_scrape_from_pages(pages_df, branches, menu_types),
            menu_types,
            clear_rejected_days=True,
        )

    return start(store, "snapshot_ingest", captures, write_batch, every)


def start_new_dish_calories(
    store: Store, menus: DataFrame, rules: RuleBook = RULES, every: str | None = None
) -> StreamingQuery:
    """Upsert dishes into `store.calories`, inserting new dishes and advancing the date of existing ones."""

    def write_batch(batch_df: DataFrame) -> None:
        estimates_df = estimate_calories(
            build_dish_catalog(batch_df).filter("dish IS NOT NULL"), rules
        )
        store.calories.overwrite(
            merge_calorie_estimates(store.calories.ensure().read(), estimates_df)
        )

    return start(store, "new_dish_calories", menus, write_batch, every)
