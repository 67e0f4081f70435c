import datetime as dt
import json
from collections import Counter, defaultdict
from random import Random

import pytest

from noontable.domain import NUMBER_EMOJI
from noontable.plans import polls as jobs
from noontable.plans.daily import STAGES, DailyPipeline
from noontable.plans.results import queue_corrections
from noontable.queries import polls, votes
from noontable.sources.datasets import read_table, read_tables
from noontable.sources.store import Store
from noontable.sources.tables import Table
from tests import brute_force
from tests.building import (
    BOT,
    append_source_file,
    make_date,
    make_ballot_entry,
    make_timestamp,
    load_rows,
    main,
    poll,
    read,
    side,
)
from tests.comparing import (
    assert_same_rows,
    count_scanned_rows,
    run_sql,
    measure_shuffle_bytes,
    sort_rows,
)

COLLECTOR_TABLES = ("reaction_payloads", "bots", "chat_users")


def key_of(row: dict) -> tuple:
    return row["branch_id"], row["created_at"]


def group_by_poll(rows: list[dict]) -> dict[tuple, list[dict]]:
    grouped = defaultdict(list)
    for row in rows:
        grouped[key_of(row)].append(row)
    return grouped


def test_ensure_table_preserves_distinct_polls(spark, messy_dir):
    stored_polls = {key_of(row): row for row in load_rows(messy_dir, "polls")}.values()
    assert_same_rows(
        polls.polls_ensure_table(spark, messy_dir).drop("data_type"),
        [
            (name, 0, len(stored_polls), sum(row[name] is None for row in stored_polls))
            for name in next(iter(stored_polls))
        ],
    )


def test_append_inserts_one_poll_per_ballot_and_preserves_existing_polls(
    spark, messy_dir
):
    expected = {}
    for entry in polls.ballot_compose(spark, messy_dir).toArrow().to_pylist():
        created_at = dt.datetime.combine(entry["menu_date"], jobs.COMPOSE_TIME, dt.UTC)
        expected.setdefault((entry["branch_id"], created_at), []).append(entry)
    stored_polls = {key_of(row): row for row in load_rows(messy_dir, "polls")}
    assert (
        stored_polls.keys() & expected.keys() and expected.keys() - stored_polls.keys()
    )
    expected |= dict.fromkeys(stored_polls, []) | group_by_poll(
        run_sql("ballot_from_json", messy_dir).to_pylist()
    )

    result = polls.poll_append(spark, messy_dir).toArrow().to_pylist()
    assert sorted(map(key_of, result)) == sorted(expected)
    for row in result:
        entries, original_row = expected[key_of(row)], stored_polls.get(
            key_of(row), {"menus": row["menus"]}
        )
        assert row["entry_count"] == len(entries)
        assert row["default_slug"] == next(
            (e["menu_slug"] for e in entries if e["is_default"]), None
        )
        assert all(
            row[name] == original_row.get(name)
            for name in ("menus", "message_ts", "updated_at")
        )


def test_append_is_idempotent_per_compose_time(spark, store, make_dir):
    data_dir = make_dir(
        menu_history=[
            make_row("Yemek", on=day) for make_row in (main, side) for day in (0, 1)
        ]
    )
    tables = read_tables(
        spark, data_dir, "menu_history", "menu_types", "calorie_lookup"
    )
    for compose_time in (dt.time(6), dt.time(6), dt.time(7)):
        jobs.append_polls(store, *tables, days=[make_date(1)], clock=compose_time)
    assert_same_rows(
        store.polls.read().select("created_at"),
        [(make_timestamp(1, "06:00"),), (make_timestamp(1, "07:00"),)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_collect_backlog_updates_only_tallied_polls(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stored_polls = {key_of(row): row for row in load_rows(data_dir, "polls")}
    tallies, responses, summaries, parsed_polls = (
        group_by_poll(run_sql(name, data_dir).to_pylist())
        for name in ("vote_tally", "poll_responses", "poll_summary", "distinct_polls")
    )
    result = polls.poll_collect_backlog(spark, data_dir).toArrow().to_pylist()
    assert tallies and sorted(map(key_of, result)) == sorted(stored_polls)
    for row in result:
        key = key_of(row)
        response_count = row.pop("response_count")
        if key not in tallies:
            stored_responses = parsed_polls[key][0]["response_list"]
            assert (row, response_count) == (
                stored_polls[key],
                None if stored_responses is None else len(stored_responses),
            )
            continue
        voters = sorted(responses[key], key=lambda r: r["user_id"])
        entries = sorted(tallies[key], key=lambda e: e["menu_index"])
        assert row | {
            name: json.loads(row[name]) for name in ("responses", "tally")
        } == stored_polls[key] | {
            "responses": [
                {
                    name: r[name]
                    for name in ("user_id", "name", "choice_index", "choice")
                }
                for r in voters
            ],
            "tally": [
                {"index": e["menu_index"], "label": e["label"], "votes": e["votes"]}
                for e in entries
            ],
            "summary": summaries[key][0]["summary"],
            "updated_at": polls.COLLECTED_AT,
        }
        assert response_count == len(voters)


def test_collect_backlog_recovers_from_interruption_and_is_idempotent(
    spark, store, make_dir, monkeypatch
):
    data_dir = make_dir(
        polls=[poll([make_ballot_entry(1)]), poll([make_ballot_entry(1)], on=1)],
        reaction_payloads=[read(one=["A"])],
    )
    tables = read_tables(spark, data_dir, *COLLECTOR_TABLES)
    jobs.import_polls(store, read_table(spark, data_dir, "polls"))

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "update", raise_interrupt)
        jobs.collect_backlog(store, *tables, make_timestamp(2))
    for collected_at in (make_timestamp(3), make_timestamp(4)):
        jobs.collect_backlog(Store(spark, store.root), *tables, collected_at)
    assert_same_rows(
        store.polls.read().select("menu_date", "updated_at"),
        [(make_date(0), make_timestamp(3)), (make_date(1), None)],
    )
    assert store.result_messages.read().count() == 1
    assert_same_rows(
        store.orders.read().select("collected_at", "votes"), [(make_timestamp(3), 1)]
    )


def test_collect_backlog_parses_inputs_once_and_leaves_invalid_polls_open(
    spark, store, make_dir
):
    num_rows = 1_000
    ballot = [make_ballot_entry(1), make_ballot_entry(2)]
    closed_polls = [
        poll(ballot, 0, {"A": 1}, branch_id=n + 10) for n in range(num_rows)
    ]
    invalid_polls = [
        poll(None, branch_id=2),
        poll("[]", branch_id=3),
        poll(ballot, branch_id=4, message_ts=None),
    ]
    payloads = [read(one=["A"]) | {"branch_id": n} for n in (2, 3, 4)] + [
        read(at="09:00") | {"payload": None}
    ]
    data_dir = make_dir(
        polls=[*closed_polls, *invalid_polls, poll(ballot), poll(ballot)],
        reaction_payloads=payloads + [read(two=["A", BOT])] * num_rows,
    )
    tables = read_tables(spark, data_dir, *COLLECTOR_TABLES)
    jobs.import_polls(store, read_table(spark, data_dir, "polls"))
    persisted_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    # Polls are scanned once to tally votes and three times to rewrite their date partition; payloads once raw and twice parsed.
    assert (
        count_scanned_rows(
            spark, lambda: jobs.collect_backlog(store, *tables, make_timestamp(1))
        )
        < 7.5 * num_rows
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_rdd_ids
    assert_same_rows(
        store.polls.read().filter("updated_at IS NULL").select("branch_id"),
        [(2,), (3,), (4,)],
    )
    assert_same_rows(
        store.orders.read().select("branch_id", "menu_index", "total_votes"),
        [(1, 2, 1)],
    )


def test_corrections_are_queued_once_per_tally_change(spark, store, make_dir):
    data_dir = make_dir(
        polls=[poll([make_ballot_entry(1), make_ballot_entry(2, default=True)])]
    )
    batches = [
        [read(at="08:00"), read(at="08:10", one=["A"]), read(at="08:10", one=["B"])],
        [
            read(at="08:20", one=["B", "C", BOT]),
            read(at="08:30", payload='{"ok":false}'),
            read(at="08:40", tada=["A"]),
        ],
        [],
    ]
    for batch in batches:
        append_source_file(data_dir, "reaction_payloads", batch * 2)
        queue_corrections(
            store, *read_tables(spark, data_dir, "polls", "reaction_payloads", "bots")
        )
    assert_same_rows(
        store.result_messages.read().drop(
            "branch_id", "created_at", "menu_date", "entry_votes", "message"
        ),
        [
            (1, make_timestamp(0, "08:00"), 0, 2, None),
            (2, make_timestamp(0, "08:10"), 2, 1, 2),
            (3, make_timestamp(0, "08:40"), 0, 2, 1),
        ],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_latest_correction_matches_current_result(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    corrections = sort_rows(polls.result_corrections(spark, data_dir))
    latest_messages = {row[:2]: row[-1] for row in corrections}
    assert len(corrections) > len(latest_messages)
    assert latest_messages == {
        key_of(row): row["message"]
        for row in run_sql("result_text", data_dir).to_pylist()
    }


@pytest.mark.parametrize("folder", ["sample_dir", "messy_dir"])
def test_handover_appends_ready_poll_winners_to_order_history(
    spark, request, make_dir, folder
):
    data_dir = request.getfixturevalue(folder)
    attached_polls = run_sql("poll_attach_message", data_dir).to_pylist()
    attached_dir = make_dir(
        polls=attached_polls,
        **{name: load_rows(data_dir, name) for name in COLLECTOR_TABLES},
    )
    ready_keys = {
        key_of(row)
        for row in run_sql("open_poll_status", attached_dir).to_pylist()
        if row["status"] == "ready"
    }
    orders = [
        row
        for row in sort_rows(run_sql("poll_winner", attached_dir))
        if row[:2] in ready_keys
    ]
    orders += sort_rows(run_sql("order_history", data_dir))
    timestamps = {
        key_of(row): (row["message_ts"], row["updated_at"] or polls.COLLECTED_AT)
        for row in attached_polls
    }
    assert ready_keys
    assert_same_rows(
        polls.order_handover(spark, data_dir),
        [(*row[:3], *timestamps[row[:2]], *row[3:]) for row in orders],
    )


def test_handover_scans_poll_messages_once(spark, make_dir):
    num_receipts = 5_000
    ballot = [make_ballot_entry(1), make_ballot_entry(2)]
    reactions = read(two=["A"])
    message_ts = reactions["message_ts"]
    receipt = {
        "branch_id": 1,
        "created_at": make_timestamp(0),
        "message_ts": message_ts,
        "posted_at": make_timestamp(0),
    }
    pending_poll, unposted_poll = (
        poll(ballot, branch_id=n, message_ts=None) for n in (1, 3)
    )
    data_dir = make_dir(
        polls=[
            pending_poll,
            pending_poll,
            poll(ballot, 0, {"A": 1}, branch_id=2, message_ts=None),
            unposted_poll,
        ],
        poll_messages=[receipt] * num_receipts + [receipt | {"branch_id": 2}],
        reaction_payloads=[reactions],
    )
    orders = []
    assert (
        count_scanned_rows(
            spark,
            lambda: orders.extend(polls.order_handover(spark, data_dir).collect()),
        )
        < 2 * num_receipts
    )
    assert sorted((row.branch_id, row.menu_index) for row in orders) == [(1, 2), (2, 1)]
    assert {row.message_ts for row in orders} == {message_ts}


def test_morning_run_modifies_only_the_run_date(spark, sample_dir):
    run_time = dt.datetime(2025, 4, 22, 20, 59, tzinfo=dt.UTC)
    scrape_results = brute_force.scrape_results(sample_dir)
    snapshot_counts = Counter(
        row[0] for row in scrape_results["menu_snapshot"] if row[1] == run_time.date()
    )
    menus = load_rows(sample_dir, "menu_history")
    history_counts = Counter(
        (row["branch_id"], row["menu_date"] == run_time.date()) for row in menus
    )
    poll_counts = Counter(
        branch_id for branch_id, _ in set(map(key_of, load_rows(sample_dir, "polls")))
    )
    report = polls.morning_run(spark, sample_dir, run_time).collect()
    assert {row["branch_id"] for row in load_rows(sample_dir, "branches")} <= {
        row.branch_id for row in report
    }
    for row in report:
        statuses = [
            run[3]
            for run in sorted(scrape_results["capture_validate"])
            if run[:2] == (row.branch_id, run_time.date())
        ]
        assert row.load_status == (
            "ok" if "ok" in statuses else ["no_run", *statuses][-1]
        )
        assert row.today_rows == (
            snapshot_counts[row.branch_id] or history_counts[row.branch_id, True]
        )
        assert row.history_rows == row.today_rows + history_counts[row.branch_id, False]
        assert row.poll_count == poll_counts[row.branch_id] + (row.menus is not None)
        assert row.entry_count == len(json.loads(row.menus or "[]"))
    assert any(row.entry_count for row in report)


def test_recount_without_multi_voters_overwrites_latest_result(spark, store, make_dir):
    ballot = [make_ballot_entry(1), make_ballot_entry(2)]
    data_dir = make_dir(
        polls=[poll(ballot, 0), poll(ballot, 1, votes={"A": 1, "B": 2})],
        reaction_payloads=[read(0, one=["A"]), read(1, one=["A"], two=["A", "B"])],
    )
    jobs.import_polls(store, read_table(spark, data_dir, "polls"))
    tables = read_tables(spark, data_dir, *COLLECTOR_TABLES)
    report = jobs.collect_latest(
        store, *tables, make_timestamp(2), drop_multi_voters=True, recount=True
    )
    summary = (
        "2025-03-04 — 1 votes\n🍲 Type 2 1\nNot counted for choosing several menus: 1"
    )
    assert report.select("summary", "winner_index", "open_polls_left").collect() == [
        (summary, 2, 1)
    ]


def test_dry_runs_match_job_output(spark, messy_dir):
    collected_df = polls.poll_collect_backlog(spark, messy_dir)
    results_df = votes.results_to_json(spark, messy_dir)
    assert_same_rows(
        results_df,
        collected_df.filter(collected_df.updated_at == polls.COLLECTED_AT).select(
            results_df.columns
        ),
    )
    appended_df = polls.poll_append(spark, messy_dir, clock=dt.time(5)).filter(
        "hour(created_at) = 5"
    )
    assert_same_rows(
        polls.ballot_to_json(spark, messy_dir),
        appended_df.select("branch_id", "menu_date", "menus"),
    )


class TestDailyRun:
    @pytest.fixture(scope="class")
    @staticmethod
    def unbroken(spark, messy_dir) -> Store:
        store = Store.temporary(spark)
        DailyPipeline(store, messy_dir, seed=3).run()
        return store

    @staticmethod
    def contents(store: Store) -> list:
        tables = (
            store.menus,
            store.rejected_runs,
            store.calories,
            store.polls,
            store.announcements,
        )
        return [
            sort_rows(table.read())
            for table in (*tables, store.result_messages, store.orders)
        ]

    def test_orders_are_derived_from_new_ballots_and_existing_reactions(
        self, unbroken, messy_dir
    ):
        sorted_polls = sorted(load_rows(messy_dir, "polls"), key=key_of)
        latest_message_ts = {
            (row["branch_id"], row["menu_date"]): row["message_ts"]
            for row in sorted_polls
        }
        reactions = run_sql("reactions_extract", messy_dir).to_pylist()
        expected = []
        for row in unbroken.polls.read().collect():
            assert row.message_ts == latest_message_ts.get(
                (row.branch_id, row.menu_date)
            )
            ballot, choice_by_user = json.loads(row.menus), {}
            for entry in reversed(ballot):
                reaction_key = (
                    row.branch_id,
                    row.message_ts,
                    NUMBER_EMOJI[entry["index"] - 1],
                )
                choice_by_user |= {
                    r["user_id"]: entry["index"]
                    for r in reactions
                    if tuple(r.values())[:3] == reaction_key
                }
            vote_counts = Counter(
                index for user, index in choice_by_user.items() if user != BOT
            )
            entry = max(
                ballot,
                key=lambda e: (vote_counts[e["index"]], "default" in e, -e["index"]),
            )
            winner = (
                entry["index"],
                entry["menu_slug"],
                "default" in entry,
                vote_counts[entry["index"]],
                entry["menu_url"],
            )
            dishes = [
                entry[course][field]
                for course in ("main", "side")
                for field in ("name", "option_id")
            ]
            totals = entry["total_price"], entry["approx_calories"]
            expected.append(
                (
                    row.branch_id,
                    row.menu_date,
                    len(ballot),
                    vote_counts.total(),
                    *winner,
                    *dishes,
                    *totals,
                )
            )
        assert {bool(order[3]) for order in expected} == {True, False}
        assert_same_rows(DailyPipeline(unbroken, messy_dir).orders(), expected)
        assert (
            unbroken.announcements.read().count()
            == unbroken.result_messages.read().count()
            == len(expected)
        )

    def test_resuming_after_each_stage_and_rerunning_matches_uninterrupted_run(
        self, spark, store, unbroken, messy_dir
    ):
        for stage in STAGES:
            DailyPipeline(
                Store(spark, store.root), messy_dir, seed=3, run_id="monday"
            ).run(last_stage=stage)
        expected = self.contents(unbroken)
        assert self.contents(store) == expected
        DailyPipeline(store, messy_dir, seed=3).run()
        assert self.contents(store) == expected


def test_handover_shuffles_historical_ballots_only_on_import(spark, set_conf, make_dir):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # The notes total 4 MB of random data, so shuffle compression cannot hide their size.
    ballots = (
        [make_ballot_entry(1, note=Random(n).randbytes(5_000).hex())]
        for n in range(400)
    )
    closed_polls = [
        poll(ballot, n % 4, {"U1": 1}, branch_id=n + 2)
        for n, ballot in enumerate(ballots)
    ]
    data_dir = make_dir(
        polls=[
            *closed_polls,
            closed_polls[0],
            *(
                poll([make_ballot_entry(1), make_ballot_entry(2)], day)
                for day in range(4)
            ),
        ],
        reaction_payloads=[read(day, two=["U1"]) for day in range(4)],
    )
    orders = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: orders.extend(polls.order_handover(spark, data_dir).collect()),
        )
        < 6_000_000
    )
    assert Counter(order.menu_index for order in orders) == {1: 400, 2: 4}
