"""Command-line interface for the jobs, streams and queries: `python -m noontable --help`."""

import argparse
import datetime as dt
import logging
import os
from collections.abc import Sequence
from functools import cached_property, partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from noontable.domain import CLOSING_TIME, CLOSING_ZONE
from noontable.functions.calorie_rules import RULES, RuleBook, rules_from_json
from noontable.functions.dates import to_local_date
from noontable.plans import calories, exchange, menus, polls
from noontable.plans.daily import DailyPipeline
from noontable.plans.morning import run_morning_pipeline
from noontable.plans.repair import repair_history
from noontable.plans.results import queue_corrections
from noontable.queries.catalog import get_all_queries
from noontable.session import build_session
from noontable.sources.chat import ClientFactory, make_client_factory
from noontable.sources.datasets import (
    has_table,
    read_for_polls,
    read_scrape_tables,
    read_table,
)
from noontable.sources.site import SESSIONS_PER_HOST
from noontable.sources.store import Store
from noontable.streaming.catalog import STREAMS, start_stream

CHAT_TOKEN_ENV_VAR = "NOONTABLE_CHAT_TOKEN"

COLLECTORS = {
    "newest-open": polls.collect_latest,
    "newest": partial(polls.collect_latest, recount=True),
    "all-open": polls.collect_backlog,
}


def _instant(text: str) -> dt.datetime:
    timestamp = (
        dt.datetime.now(dt.UTC) if text == "now" else dt.datetime.fromisoformat(text)
    )
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)


def _day(text: str) -> dt.date | str:
    return text if text in ("today", "all") else dt.date.fromisoformat(text)


def _rule_file(path: str) -> RuleBook:
    try:
        return rules_from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "--data": {"required": True, "help": "folder of the source tables"},
    "--store": {"required": True, "help": "folder of the stored tables"},
    "--history": {
        "help": "folder with polls, menu_history or calorie_lookup to import"
    },
    "--day": {
        "dest": "days",
        "action": "append",
        "type": _day,
        "help": "a date, 'all', or by default 'today'",
    },
    "--clock": {
        "type": _instant,
        "default": "now",
        "help": "the run's instant, in UTC unless it has a zone",
    },
    "--at": {
        "type": dt.time.fromisoformat,
        "default": polls.COMPOSE_TIME,
        "help": "UTC time of new polls",
    },
    "--seed": {"type": int, "default": 0, "help": "seed for drawing the dishes"},
    "--rules": {
        "type": _rule_file,
        "default": RULES,
        "help": "JSON file with calorie rules; default: the built-in",
    },
    "--run-id": {"help": "a restart under the same id skips the finished stages"},
    "--polls": {
        "choices": COLLECTORS,
        "default": "newest-open",
        "help": "which polls of each branch to count",
    },
    "--drop-multi-voters": {
        "action": "store_true",
        "help": "leave out people who chose several menus",
    },
    "--sessions-per-host": {
        "type": int,
        "default": SESSIONS_PER_HOST,
        "help": "most branches of a site at once",
    },
    "--chat-url": {
        "required": True,
        "help": f"the chat's web API; its token is read from {CHAT_TOKEN_ENV_VAR}",
    },
    "stream": {"choices": STREAMS},
    "--every": {
        "help": "batch interval such as '1 minute'; default: stop when the input is used up"
    },
    "--files-per-batch": {"type": int, "help": "most files to take in one batch"},
    "--closes": {
        "type": dt.time.fromisoformat,
        "default": CLOSING_TIME,
        "help": "local time when voting ends",
    },
    "--zone": {"default": CLOSING_ZONE, "help": "time zone of 'today' and --closes"},
    "query": {
        "choices": get_all_queries(),
        "metavar": "query",
        "help": "see the command 'queries'",
    },
    "--output": {
        "help": "a new folder to write Parquet to; default: show the first rows"
    },
}


class Commands:
    """Subcommand handlers, one method per command. Each method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.args.store)

    @cached_property
    def days(self) -> list[dt.date] | None:
        """The dates to process, or None for all dates."""
        days = self.args.days or ["today"]
        today = to_local_date(self.args.clock, self.args.zone)
        return (
            None
            if "all" in days
            else [today if day == "today" else day for day in days]
        )

    def _landed(self, name: str) -> DataFrame:
        return read_for_polls(
            self.args.data, name, self.store.polls.ensure().read(self.days)
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.data, name)

    def _chat(self) -> ClientFactory:
        if CHAT_TOKEN_ENV_VAR not in os.environ:
            raise SystemExit(f"Set {CHAT_TOKEN_ENV_VAR} to the bot's token.")
        return make_client_factory(self.args.chat_url, os.environ[CHAT_TOKEN_ENV_VAR])

    def init(self) -> None:
        """Create the poll table if it is missing, and optionally import history from another folder."""
        self.store.polls.ensure()
        importers = [
            ("polls", polls.import_polls),
            ("polls", polls.import_orders),
            ("menu_history", menus.import_history),
            ("calorie_lookup", calories.import_lookup),
        ]
        for name, importer in importers:
            if self.args.history and has_table(self.spark, self.args.history, name):
                importer(self.store, read_table(self.spark, self.args.history, name))

    def fetch(self) -> None:
        """Scrape every branch and write its pages to the landing directory."""
        args = self.args
        tables = map(self._table, ("branches", "menu_types"))
        exchange.fetch_menus(
            args.data,
            *tables,
            args.clock,
            args.zone,
            sessions_per_host=args.sessions_per_host,
        )

    def morning(self) -> None:
        """Load today's pages, open today's polls and queue their announcements. Fails if a branch was rejected."""
        args = self.args
        menus.raise_on_rejected_days(
            run_morning_pipeline(
                self.store, args.data, args.clock, args.zone, args.seed, args.closes
            )
        )

    def snapshot(self) -> None:
        """Validate the captured runs and load their snapshots. Fails if a branch had only rejected runs."""
        tables = read_scrape_tables(self.spark, self.args.data, self.days)
        menus.raise_on_rejected_days(
            menus.load_snapshot(self.store, *tables, self.days)
        )

    def calories(self) -> None:
        """Rebuild the calorie lookup from the stored menus."""
        calories.rebuild_calories(self.store, self.store.menus.read(), self.args.rules)

    def compose(self) -> None:
        """Compose the ballots, insert their polls and queue their announcements."""
        store, args = self.store, self.args
        tables = (
            store.menus.read(self.days),
            self._table("menu_types"),
            store.calories.read(),
        )
        polls.append_polls(store, *tables, self.days, args.at, args.seed)
        polls.queue_announcements(
            store, self._table("branches"), self.days, args.closes
        )

    def announce(self) -> None:
        """Post the queued announcements and seed their number reactions."""
        args = self.args
        branches = self._table("branches")
        exchange.post_announcements(
            self.store, args.data, branches, self._chat(), args.clock, self.days
        )

    def attach(self) -> None:
        """Update the polls with message IDs from the receipts in the landing directory."""
        polls.attach_message_ids(self.store, self._landed("poll_messages"), self.days)

    def reactions(self) -> None:
        """Fetch the reactions of every open poll, and the names of new voters, into the landing directory."""
        landing_dir = self.args.data
        branches = self._table("branches")
        client_factory = self._chat()
        exchange.fetch_reactions(
            landing_dir,
            self.store.polls.read(self.days),
            branches,
            client_factory,
            self.args.clock,
        )
        exchange.fetch_voter_names(
            landing_dir,
            self._landed("reaction_payloads"),
            self._table("bots"),
            client_factory,
        )

    def close(self) -> None:
        """Collect the polls that were read after their deadline, store their orders and queue their results."""
        args = self.args
        polls.close_polls(
            self.store,
            args.data,
            args.clock,
            args.closes,
            args.zone,
            args.drop_multi_voters,
            self.days,
        )

    def collect(self) -> None:
        """Count or recount polls regardless of their deadline, store their orders and queue their results."""
        tables = (
            self._landed("reaction_payloads"),
            self._table("bots"),
            self._table("chat_users"),
        )
        COLLECTORS[self.args.polls](
            self.store, *tables, self.args.clock, self.args.drop_multi_voters, self.days
        )

    def corrections(self) -> None:
        """Queue the result of each open poll, and a correction for every later read that changes its counts."""
        payloads = self._landed("reaction_payloads")
        queue_corrections(
            self.store, self.store.polls.read(self.days), payloads, self._table("bots")
        )

    def results(self) -> None:
        """Post the queued results and corrections."""
        exchange.post_results(
            self.store,
            self._table("branches"),
            self._chat(),
            self.args.clock,
            self.days,
        )

    def daily(self) -> None:
        """Run every stage from captured pages to the lunch orders."""
        args = self.args
        DailyPipeline(
            self.store,
            args.data,
            self.days,
            args.at,
            args.seed,
            args.run_id,
            args.rules,
        ).run()

    def repair(self) -> None:
        """Move superseded, invalid and duplicate rows from the menu history to the quarantine."""
        repair_history(self.store, self._table("menu_types"), self.days)

    def stream(self) -> None:
        """Run a streaming job, resuming from its checkpoint in the store."""
        args = self.args
        options_by_stream = {
            "poll-close": {"closing_time": args.closes, "zone": args.zone},
            "new-dish-calories": {"rules": args.rules},
        }
        options = {"every": args.every, **options_by_stream.get(args.stream, {})}
        start_stream(
            args.stream, self.store, args.data, args.files_per_batch, **options
        ).awaitTermination()

    def query(self) -> None:
        """Run a predefined query on the data folder."""
        result_df = get_all_queries()[self.args.query](self.spark, self.args.data)
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show(truncate=60)


_DATE_SCOPED_OPTIONS = "--data --store --day --clock --zone"
_COMMANDS = {
    Commands.init: "--store --history",
    Commands.fetch: "--data --clock --zone --sessions-per-host",
    Commands.morning: "--data --store --clock --zone --seed --closes",
    Commands.snapshot: _DATE_SCOPED_OPTIONS,
    Commands.calories: "--store --rules",
    Commands.compose: f"{_DATE_SCOPED_OPTIONS} --at --seed --closes",
    Commands.announce: f"{_DATE_SCOPED_OPTIONS} --chat-url",
    Commands.attach: _DATE_SCOPED_OPTIONS,
    Commands.reactions: f"{_DATE_SCOPED_OPTIONS} --chat-url",
    Commands.close: f"{_DATE_SCOPED_OPTIONS} --closes --drop-multi-voters",
    Commands.collect: f"{_DATE_SCOPED_OPTIONS} --polls --drop-multi-voters",
    Commands.corrections: _DATE_SCOPED_OPTIONS,
    Commands.results: f"{_DATE_SCOPED_OPTIONS} --chat-url",
    Commands.daily: f"{_DATE_SCOPED_OPTIONS} --at --seed --run-id --rules",
    Commands.repair: _DATE_SCOPED_OPTIONS,
    Commands.stream: "stream --data --store --every --files-per-batch --closes --zone --rules",
    Commands.query: "query --data --output",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="noontable", description="Menu snapshots and lunch polls on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in get_all_queries().items():
            print(f"{name:26}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("noontable").setLevel(logging.INFO)
    try:
        args.run(Commands(SparkSession.getActiveSession() or build_session(), args))
    except menus.ScrapeRejected as error:
        raise SystemExit(str(error)) from error
