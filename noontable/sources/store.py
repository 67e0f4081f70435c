"""Stored tables that the jobs use to exchange data."""

from functools import cached_property

from pyspark.sql import SparkSession

from noontable.sources import schemas
from noontable.sources.scratch import create_scratch_dir
from noontable.sources.tables import Table


class Store:
    """The collection of tables under one root directory.

    They use the same naming and layout as source tables. A store that shares its root with the source
    tables is therefore also a valid data directory for every query.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in scratch storage that lasts until its scratch scope or the application exits."""
        return cls(spark, create_scratch_dir(spark))

    def table(
        self, name: str, ddl: str, partition: str | None = None, order: tuple = ()
    ) -> Table:
        return Table(self.spark, self.root, name, ddl, partition, order)

    def stream_checkpoint(self, name: str) -> str:
        return f"{self.root}/_streams/{name}"

    @cached_property
    def menus(self) -> Table:
        """Daily snapshots: one row per selectable option, or a placeholder row for an unavailable menu."""
        return self.table("menu_history", schemas.MENUS_SCHEMA, "menu_date")

    @cached_property
    def rejected_runs(self) -> Table:
        """Scrape runs that were not loaded, with the rejection reason."""
        return self.table("rejected_runs", schemas.REJECTED_RUNS_SCHEMA, "menu_date")

    @cached_property
    def quarantine(self) -> Table:
        """Rows removed from the menu history by a repair, with the reason."""
        return self.table("menu_quarantine", schemas.QUARANTINE_SCHEMA, "menu_date")

    @cached_property
    def calories(self) -> Table:
        """Calorie lookup table: one row per group and dish, sorted by those columns."""
        return self.table(
            "calorie_lookup", schemas.CALORIES_SCHEMA, order=("group_name", "dish")
        )

    @cached_property
    def calorie_checks(self) -> Table:
        """Not-null check results for the latest calorie estimates."""
        return self.table("calorie_checks", schemas.CHECK_RESULTS_SCHEMA)

    @cached_property
    def polls(self) -> Table:
        """One row per poll: inserted with its ballot, then updated with its message and results."""
        return self.table("polls", schemas.POLLS_SCHEMA, "menu_date")

    @cached_property
    def announcements(self) -> Table:
        """Outbox holding the announcement text for each ballot."""
        return self.table("announcements", schemas.OUTBOX_SCHEMA, "menu_date")

    @cached_property
    def result_messages(self) -> Table:
        """Outbox holding the result message for each tallied poll, with a new revision whenever its counts change."""
        return self.table(
            "result_messages", schemas.RESULT_MESSAGES_SCHEMA, "menu_date"
        )

    @cached_property
    def result_receipts(self) -> Table:
        """Delivery receipts from the chat service for posted result messages."""
        return self.table(
            "result_receipts", schemas.RESULT_RECEIPTS_SCHEMA, "menu_date"
        )

    @cached_property
    def orders(self) -> Table:
        """The order to place for each poll."""
        return self.table("orders", schemas.ORDERS_SCHEMA, "menu_date")
