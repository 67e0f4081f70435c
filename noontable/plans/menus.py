"""Morning menu load: validate scrape runs and store each branch-day's snapshot."""

import datetime as dt
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from noontable.domain import BRANCH_DAY_KEY, SCRAPE_RUN_KEY
from noontable.functions.dates import build_menu_date_filter
from noontable.operators import snapshot
from noontable.operators.checks import validate_menus
from noontable.operators.pages import parse_pages, with_branch_check
from noontable.sources.scratch import materialize
from noontable.sources.store import Store

log = logging.getLogger(__name__)


class ScrapeRejected(RuntimeError):
    """Raised when every run for a branch-day was rejected. All other branch-days were stored."""


class ScrapeResult(NamedTuple):
    """The validation status of every run, and the snapshot rows from each branch-day's latest valid run."""

    runs: DataFrame
    rows: DataFrame


def parse_and_check_pages(captures: DataFrame, branches: DataFrame) -> DataFrame:
    """Apply the branch check and parse the pages, so downstream steps do not need the raw HTML."""
    return parse_pages(with_branch_check(captures, branches))


def build_scrape_from_pages(
    pages: DataFrame, branches: DataFrame, menu_types: DataFrame
) -> ScrapeResult:
    """Validate runs and build snapshot rows from the output of `parse_and_check_pages`.

    `pages` is read multiple times, so it should be stored or materialized.
    """
    menus = materialize(snapshot.get_listed_menus(pages.drop("groups"), menu_types))
    runs = materialize(snapshot.validate_runs(pages, menus, branches))
    return ScrapeResult(
        runs, snapshot.build_snapshot_rows(pages, menus, runs, branches)
    )


def build_scrape_from_captures(
    captures: DataFrame, branches: DataFrame, menu_types: DataFrame
) -> ScrapeResult:
    """Parse every captured page once, then validate the runs and build the snapshot rows."""
    return build_scrape_from_pages(
        materialize(parse_and_check_pages(captures, branches)), branches, menu_types
    )


def record_rejections(store: Store, runs: DataFrame) -> None:
    """Upsert rejected runs with their reasons, and delete the records of runs that are now valid."""
    store.rejected_runs.replace(
        runs.filter("status != 'ok'"), SCRAPE_RUN_KEY, also_delete=runs
    )


def write_scrape(
    store: Store,
    scrape: ScrapeResult,
    menu_types: DataFrame,
    clear_rejected_days: bool = False,
) -> None:
    """Record rejected runs, validate the snapshot rows, and overwrite the branch-days they cover."""
    record_rejections(store, scrape.runs)
    batch = store.menus.pin(scrape.rows)
    validate_menus(batch.rows, menu_types)
    store.menus.replace(
        batch, BRANCH_DAY_KEY, also_delete=scrape.runs if clear_rejected_days else None
    )


def validate_captures(
    store: Store, captures: DataFrame, branches: DataFrame, menu_types: DataFrame
) -> DataFrame:
    """Return the validation status of every run and record the rejected ones. Product pages are not parsed."""
    pages = materialize(parse_and_check_pages(captures, branches).drop("groups"))
    runs = materialize(
        snapshot.validate_runs(
            pages, snapshot.get_listed_menus(pages, menu_types), branches
        )
    )
    record_rejections(store, runs)
    return runs


def load_snapshot(
    store: Store,
    captures: DataFrame,
    branches: DataFrame,
    menu_types: DataFrame,
    days: list[dt.date] | None = None,
) -> DataFrame:
    """Load the captures for `days` (all days by default), overwriting each branch-day that has new rows.

    Other branches and days are left unchanged, as are days whose runs were all rejected. No menus are written
    if the new rows fail validation. Returns the validation status of every run.
    """
    scrape = build_scrape_from_captures(
        captures.filter(build_menu_date_filter(days)), branches, menu_types
    )
    write_scrape(store, scrape, menu_types)
    return scrape.runs


def raise_on_rejected_days(runs: DataFrame) -> None:
    """Log every branch-day whose runs were all rejected, then raise `ScrapeRejected` if there are any."""
    rejected_days = (
        snapshot.load_status(runs)
        .filter("status != 'ok'")
        .orderBy("menu_date", "branch_id")
    )
    rejected_count = 0
    for rejected_count, row in enumerate(rejected_days.toLocalIterator(), 1):
        log.error(
            "Branch %s has no usable scrape for %s: %s",
            row.branch_id,
            row.menu_date,
            row.status,
        )
    if rejected_count:
        raise ScrapeRejected(
            f"Branch-days that were not loaded: {rejected_count}. See the log or the table rejected_runs."
        )


def import_history(store: Store, menu_history: DataFrame) -> None:
    """Import external snapshots unchanged, overwriting the branch-days they cover."""
    store.menus.replace(menu_history, BRANCH_DAY_KEY)
