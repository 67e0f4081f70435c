"""Registry of streaming jobs, started by name against the tables in a data directory."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from noontable.sources.datasets import read_table, read_tables, read_table_stream
from noontable.sources.store import Store
from noontable.streaming import feed, menus, polls


class StreamSpec(NamedTuple):
    """A job's start function and its input tables: streamed, reread for every micro-batch, or read once."""

    start: Callable[..., StreamingQuery]
    streamed: list[str]
    reread: list[str]
    static: list[str]


STREAMS = {
    "snapshot-ingest": StreamSpec(
        menus.start_snapshot_ingest, ["page_captures"], [], ["branches", "menu_types"]
    ),
    "new-dish-calories": StreamSpec(
        menus.start_new_dish_calories, ["menu_history"], [], []
    ),
    "poll-close": StreamSpec(
        polls.start_poll_close, ["reaction_events"], ["polls"], ["bots"]
    ),
    "poll-results": StreamSpec(
        polls.start_poll_results, ["reaction_payloads"], ["polls"], ["bots"]
    ),
    "live-votes": StreamSpec(feed.start_live_votes, ["reaction_events"], [], ["bots"]),
    "reaction-rates": StreamSpec(
        feed.start_reaction_rates, ["reaction_events"], [], ["bots"]
    ),
    "voter-sessions": StreamSpec(
        feed.start_voter_sessions, ["reaction_events"], [], ["bots"]
    ),
    "first-vote-delay": StreamSpec(
        feed.start_first_vote_delay, ["poll_messages", "reaction_events"], [], ["bots"]
    ),
}


def start_stream(
    name: str,
    store: Store,
    data_dir: str,
    files_per_batch: int | None = None,
    **options: object
) -> StreamingQuery:
    """Start a job from its checkpoint in the store. `options`, such as `every`, are passed to its start function."""
    spec, spark = STREAMS[name], store.spark
    return spec.start(
        store,
        *(
            read_table_stream(spark, data_dir, table, files_per_batch)
            for table in spec.streamed
        ),
        *(partial(read_table, spark, data_dir, table) for table in spec.reread),
        *read_tables(spark, data_dir, *spec.static),
        **options,
    )
