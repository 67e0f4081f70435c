"""End-to-end daily pipeline, from captured pages to lunch orders."""

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.domain import BRANCH_DAY_KEY, CLOSING_TIME, CLOSING_ZONE, POLL_KEY
from noontable.functions.calorie_rules import RULES, RuleBook
from noontable.functions.dates import make_zoned_timestamp, build_menu_date_filter
from noontable.operators.skew import first_per_key
from noontable.plans import calories, menus, polls
from noontable.sources.datasets import (
    read_for_polls,
    read_scrape_tables,
    read_table,
    read_tables,
)
from noontable.sources.files import Folder
from noontable.sources.store import Store

log = logging.getLogger(__name__)

STAGES = (
    "load_menus",
    "update_calories",
    "open_polls",
    "adopt_messages",
    "collect_votes",
)
DAILY_ORDER_COLUMNS = """
    branch_id menu_date entry_count total_votes menu_index menu_slug is_default votes menu_url main_name
    main_option_id side_name side_option_id total_price approx_calories""".split()


@dataclass(frozen=True)
class DailyPipeline:
    """Run the daily stages in order. Each reads only source tables and the stored output of earlier stages.

    Every stage is idempotent, so an interrupted run can be restarted. With a `run_id`,
    completed stages are also checkpointed in the store, and a restart with the same id skips them.
    """

    store: Store
    data_dir: str
    days: list[dt.date] | None = None
    clock: dt.time = polls.COMPOSE_TIME
    seed: int = 0
    run_id: str | None = None
    rules: RuleBook = field(default_factory=lambda: RULES)

    def run(self, last_stage: str = STAGES[-1]) -> DataFrame:
        """Run up to and including `last_stage`, and return the stored orders for `days`."""
        checkpoint_dir = Folder(
            self.store.spark, f"{self.store.root}/_runs/{self.run_id}"
        )
        for stage in STAGES[: STAGES.index(last_stage) + 1]:
            if self.run_id and checkpoint_dir.has(stage):
                log.info("Skipping %s, which is finished", stage)
                continue
            log.info("Running %s", stage)
            getattr(self, stage)()
            if self.run_id:
                checkpoint_dir.create_text(stage, "")
        return self.orders()

    def load_menus(self) -> None:
        menus.load_snapshot(
            self.store,
            *read_scrape_tables(self.store.spark, self.data_dir, self.days),
            self.days,
        )

    def update_calories(self) -> None:
        """Rebuild the lookup on a full run, or incrementally add new dishes when `days` is set."""
        job = (
            calories.rebuild_calories if self.days is None else calories.extend_calories
        )
        job(self.store, self.store.menus.read(self.days), self.rules)

    def open_polls(self) -> None:
        store = self.store
        branches, menu_types = self._read("branches", "menu_types")
        polls.append_polls(
            store,
            store.menus.read(self.days),
            menu_types,
            store.calories.read(),
            self.days,
            self.clock,
            self.seed,
        )
        polls.queue_announcements(store, branches, self.days)

    def adopt_messages(self) -> None:
        """Fill in each new poll's `message_ts` from the latest source poll for the same branch-day."""
        polls_without_message = (
            self._own_polls()
            .filter("message_ts IS NULL")
            .select(*POLL_KEY, "menu_date")
        )
        source_polls = read_table(self.store.spark, self.data_dir, "polls").filter(
            build_menu_date_filter(self.days)
        )
        latest_messages = first_per_key(
            source_polls, BRANCH_DAY_KEY, F.desc("created_at")
        ).select(*BRANCH_DAY_KEY, "message_ts")
        self.store.polls.update(
            polls_without_message.join(latest_messages.dropna(), BRANCH_DAY_KEY),
            POLL_KEY,
            ["message_ts"],
        )

    def collect_votes(self) -> None:
        """Tally the polls and order the winners, falling back to the default if reactions could not be fetched."""
        open_polls = self._own_polls().filter("updated_at IS NULL")
        payloads = read_for_polls(self.data_dir, "reaction_payloads", open_polls)
        closed_at = make_zoned_timestamp("menu_date", CLOSING_TIME, CLOSING_ZONE)
        user_tables = self._read("bots", "chat_users")
        polls.collect_polls(
            self.store,
            open_polls,
            payloads,
            *user_tables,
            closed_at,
            order_if_unread=True,
        )

    def orders(self) -> DataFrame:
        """Return this pipeline's order for each branch and day."""
        return (
            self.store.orders.read(self.days)
            .filter(self._is_own())
            .select(DAILY_ORDER_COLUMNS)
        )

    def _is_own(self) -> Column:
        return F.col("created_at") == make_zoned_timestamp(
            "menu_date", self.clock, "UTC"
        )

    def _own_polls(self) -> DataFrame:
        return self.store.polls.ensure().read(self.days).filter(self._is_own())

    def _read(self, *names: str) -> list[DataFrame]:
        return read_tables(self.store.spark, self.data_dir, *names)
