"""Streaming tests with out-of-order micro-batches, restarts between batches and a replayed batch."""

from collections.abc import Callable
from pathlib import Path
from random import Random

import pytest

from noontable.domain import DEFAULT_SLUG
from noontable.plans.calories import import_lookup
from noontable.plans.polls import attach_message_ids, import_polls
from noontable.sources.datasets import read_table
from noontable.sources.store import Store
from noontable.streaming import feed, polls
from noontable.streaming.catalog import STREAMS, start_stream
from tests import brute_force
from tests.building import (
    append_source_file,
    branch,
    make_capture,
    make_ballot_entry,
    make_event,
    make_timestamp,
    poll,
    read,
    make_valid_run,
)
from tests.comparing import assert_same_rows, run_sql
from tests.messy import generate_messy_tables


@pytest.fixture
def run_stream(spark, store) -> Callable[..., None]:
    """Return a function that starts a stream from its checkpoint and waits until all available input is processed."""

    def run(name: str, data_dir: str, **options) -> None:
        start_stream(
            name, Store(spark, store.root), data_dir, **options
        ).awaitTermination()

    return run


@pytest.fixture
def feed_in_parts(store, make_dir, run_stream) -> Callable[[str], None]:
    def run_in_batches(name: str) -> None:
        tables = generate_messy_tables(seed=1)
        streamed_tables = {table: tables.pop(table) for table in STREAMS[name].streamed}
        data_dir = make_dir(**tables)
        for batch_index in range(2):
            for table, rows in streamed_tables.items():
                append_source_file(
                    data_dir, table, Random(0).sample(rows, len(rows))[batch_index::2]
                )
            run_stream(name, data_dir)
        # Delete the last batch's commit file to simulate a crash between the write and the checkpoint commit.
        (commits_dir,) = Path(store.root).glob("_streams/*/commits")
        for filename in ("1", ".1.crc"):
            (commits_dir / filename).unlink()
        run_stream(name, data_dir)
        assert (commits_dir / "1").exists()

    return run_in_batches


@pytest.mark.parametrize(
    "name, outcome",
    [
        (
            "poll-close",
            lambda store: polls.get_closed_tallies_table(store)
            .read()
            .drop("menu_date"),
        ),
        (
            "poll-results",
            lambda store: polls.get_poll_results_table(store).read().drop("menu_date"),
        ),
        ("live-votes", feed.live_votes),
        ("reaction-rates", feed.reaction_rates),
        ("voter-sessions", feed.voter_sessions),
        ("first-vote-delay", feed.first_vote_delays),
    ],
)
def test_output_is_independent_of_order_batching_and_restarts(
    store, messy_dir, feed_in_parts, name, outcome
):
    feed_in_parts(name)
    assert_same_rows(
        outcome(store), run_sql(f"stream_{name.replace('-', '_')}", messy_dir)
    )


def test_snapshot_ingest_handles_runs_split_across_batches(
    store, messy_dir, feed_in_parts
):
    feed_in_parts("snapshot-ingest")
    expected = brute_force.scrape_results(messy_dir)
    assert_same_rows(store.menus.read(), expected["menu_snapshot"])
    assert_same_rows(
        store.rejected_runs.read(),
        [run for run in expected["capture_validate"] if run[3] != "ok"],
    )


def test_late_failed_retries_restore_previous_run_then_clear_snapshot(
    store, make_dir, run_stream
):
    data_dir = make_dir(branches=[branch()])
    batches = [
        (
            make_valid_run(1, "Eski", at="06:00")
            + make_valid_run(3, "Yeni", at="07:00"),
            [("Yeni",), ("Cacık",)],
        ),
        ([make_capture(5, None, DEFAULT_SLUG, at="07:00")], [("Eski",), ("Cacık",)]),
        ([make_capture(6, None, at="06:00")], []),
    ]
    for captures, expected_dishes in batches:
        append_source_file(data_dir, "page_captures", captures)
        run_stream("snapshot-ingest", data_dir)
        assert_same_rows(store.menus.read().select("option_name"), expected_dishes)


def test_vote_updated_on_different_day_keeps_single_row(store, make_dir, run_stream):
    data_dir = make_dir()
    batches = [
        (make_event(1, "07:00", "A", "two", on=1), (2, 1, make_timestamp(1, "07:00"))),
        (
            make_event(2, "07:00", "A", "two", "remove", on=3),
            (None, 2, make_timestamp(3, "07:00")),
        ),
        (
            make_event(3, "07:00", "A", "three", on=0),
            (3, 3, make_timestamp(3, "07:00")),
        ),
    ]
    for event, expected_vote in batches:
        append_source_file(
            data_dir, "reaction_events", [event | {"message_ts": "0.100"}]
        )
        run_stream("live-votes", data_dir)
        assert_same_rows(
            feed.live_votes(store).select(
                "current_index", "event_count", "last_event_at"
            ),
            [expected_vote],
        )


def test_first_hour_window_spans_midnight_regardless_of_arrival_order(
    store, make_dir, run_stream
):
    def make_poll_message(at: str) -> dict:
        return {
            "branch_id": 1,
            "created_at": make_timestamp(),
            "message_ts": "0.100",
            "posted_at": make_timestamp(0, at),
        }

    def make_vote_event(event_id: int, on: int, at: str) -> dict:
        return make_event(event_id, at, "A", on=on) | {"message_ts": "0.100"}

    data_dir = make_dir()
    batches = [
        ("poll_messages", [make_poll_message("23:30")], [0]),
        (
            "reaction_events",
            [
                make_vote_event(1, 1, "00:00"),
                make_vote_event(2, 1, "00:29:59.999999"),
                make_vote_event(3, 1, "00:30"),
            ],
            [2],
        ),
        (
            "poll_messages",
            [make_poll_message("23:00"), make_poll_message("23:45")],
            [0, 2, 3],
        ),
        (
            "reaction_events",
            [make_vote_event(4, 0, "23:30"), make_vote_event(4, 0, "23:30")],
            [1, 3, 3],
        ),
    ]
    for table, rows, expected_adds in batches:
        append_source_file(data_dir, table, rows)
        run_stream("first-vote-delay", data_dir)
        assert [
            row.first_hour_adds
            for row in feed.first_vote_delays(store).orderBy("posted_at").collect()
        ] == expected_adds
    assert_same_rows(
        feed.first_vote_delays(store), run_sql("stream_first_vote_delay", data_dir)
    )


def test_deadline_is_exclusive_and_uses_configured_time_zone(
    store, make_dir, run_stream
):
    events = [
        make_event(1, "09:59:59.999999", "A", "two"),
        make_event(2, "10:00", "A", "two", "remove"),
        make_event(3, "10:00", "B", "one"),
    ]
    data_dir = make_dir(
        polls=[
            poll([make_ballot_entry(1), make_ballot_entry(2)]),
            poll([make_ballot_entry(3)], on=1),
        ],
        reaction_events=events,
    )
    run_stream(
        "poll-close",
        data_dir,
        closing_time=make_timestamp(0, "11:00").time(),
        zone="Europe/Berlin",
    )
    assert_same_rows(
        polls.get_closed_tallies_table(store)
        .read()
        .select("menu_index", "votes", "is_winner"),
        [(1, 0, False), (2, 1, True), (3, 0, True)],
    )


@pytest.mark.parametrize(
    "name, counted",
    [
        ("live-votes", lambda store: feed.live_votes(store).select("event_count")),
        (
            "reaction-rates",
            lambda store: feed.reaction_rates(store).select("add_count"),
        ),
        (
            "voter-sessions",
            lambda store: feed.voter_sessions(store).select("event_count"),
        ),
        (
            "first-vote-delay",
            lambda store: feed.first_vote_delays(store).select("first_hour_adds"),
        ),
    ],
)
def test_very_late_event_is_counted_once_without_streaming_state(
    store, make_dir, run_stream, name, counted
):
    poll_messages = [
        {
            "branch_id": 1,
            "created_at": make_timestamp(on),
            "message_ts": f"{on}.100",
            "posted_at": make_timestamp(on, "07:00"),
        }
        for on in (0, 40)
    ]
    on_time_event = make_event(1, "07:10", "A", on=0)
    late_event = make_event(3, "07:11", "A", on=0) | {"received_at": make_timestamp(41)}
    data_dir = make_dir(
        poll_messages=poll_messages,
        reaction_events=[on_time_event, make_event(2, "07:10", "A", on=40)],
    )
    run_stream(name, data_dir)
    append_source_file(
        data_dir, "reaction_events", [on_time_event, late_event, late_event]
    )
    run_stream(name, data_dir)
    assert_same_rows(counted(store), [(2,), (1,)])
    assert not list(Path(store.root).glob("_streams/*/state"))


def test_late_event_merges_sessions_across_midnight(store, make_dir, run_stream):
    data_dir = make_dir(
        reaction_events=[
            make_event(1, "23:55", "A"),
            make_event(2, "00:05", "A", action="remove", on=1),
        ]
    )
    run_stream("voter-sessions", data_dir)
    assert feed.voter_sessions(store).count() == 2
    append_source_file(data_dir, "reaction_events", [make_event(3, "00:00", "A", on=1)])
    run_stream("voter-sessions", data_dir)
    assert_same_rows(
        feed.voter_sessions(store),
        [(1, "A", make_timestamp(0, "23:55"), make_timestamp(1, "00:05"), 3, 1)],
    )


def test_empty_source_yields_zero_tallies_and_default_winner(
    store, tmp_path, run_stream
):
    append_source_file(
        tmp_path,
        "polls",
        [poll([make_ballot_entry(1), make_ballot_entry(2, default=True)])],
    )
    append_source_file(tmp_path, "bots", [])
    (tmp_path / "reaction_events.parquet").mkdir()
    run_stream("poll-close", str(tmp_path))
    tallies_df = polls.get_closed_tallies_table(store).read()
    assert_same_rows(
        tallies_df.select("menu_index", "votes", "is_winner"),
        [(1, 0, False), (2, 0, True)],
    )


@pytest.mark.parametrize("restart", [True, False], ids=["restarted", "running"])
@pytest.mark.parametrize(
    "name, arrivals, votes",
    [
        (
            "poll-close",
            [
                make_event(1, "07:00", "A"),
                make_event(2, "07:00", "B"),
                make_event(3, "09:00", None, action="heartbeat"),
            ],
            lambda store: polls.get_closed_tallies_table(store).read().select("votes"),
        ),
        (
            "poll-results",
            [read(one=["A"]), read(one=["B"]), read(on=5)],
            lambda store: polls.get_poll_results_table(store)
            .read()
            .select("total_votes"),
        ),
    ],
)
def test_counts_votes_received_before_message_id_is_attached(
    spark, store, make_dir, name, arrivals, votes, restart
):
    poll_message = {
        "branch_id": 1,
        "created_at": make_timestamp(),
        "message_ts": "0.100",
        "posted_at": make_timestamp(),
    }
    history_dir = make_dir(
        polls=[poll([make_ballot_entry(1)], message_ts=None)],
        poll_messages=[poll_message],
    )
    import_polls(store, read_table(spark, history_dir, "polls"))
    (table,) = STREAMS[name].streamed
    append_source_file(store.root, "bots", [])
    append_source_file(store.root, table, arrivals[:2])
    query = start_stream(
        name, store, store.root, every=None if restart else "100 milliseconds"
    )
    try:
        query.processAllAvailable()
        attach_message_ids(store, read_table(spark, history_dir, "poll_messages"))
        if restart:
            start_stream(name, store, store.root)
        else:
            append_source_file(store.root, table, arrivals[2:])
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(votes(store), [(2,)])
