from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from noontable.operators import skew
from noontable.operators.skew import repeat_rows
from noontable.plans.menus import import_history
from noontable.plans.repair import repair_history
from noontable.queries.menus import menu_history_repair
from noontable.sources.datasets import read_tables
from tests.building import make_date, make_timestamp, load_rows, main
from tests.comparing import assert_same_rows, measure_shuffle_bytes


@pytest.mark.parametrize("folder", ["small_dir", "messy_dir"])
def test_assigns_first_matching_disposition_to_each_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(
        load_rows(data_dir, "menu_history"), key=lambda row: row["scraped_at"]
    )
    latest_scraped_at = {
        (row["branch_id"], row["menu_date"]): row["scraped_at"] for row in rows
    }
    known_slugs = {row["menu_slug"] for row in load_rows(data_dir, "menu_types")}
    occurrences = Counter()
    expected = []
    for row in rows:
        occurrences[values := tuple(row.values())] += 1
        reasons = {
            "superseded": row["scraped_at"]
            < latest_scraped_at[row["branch_id"], row["menu_date"]],
            "null_menu_id": row["menu_id"] is None,
            "unknown_slug": row["menu_slug"] not in known_slugs,
            "copy": occurrences[values] > 1,
        }
        expected.append(
            (
                *values,
                next(
                    (reason for reason, applies in reasons.items() if applies), "kept"
                ),
            )
        )
    assert_same_rows(menu_history_repair(spark, data_dir), expected)


def test_repair_recovers_from_interruption_and_is_idempotent(
    spark, store, make_dir, monkeypatch
):
    invalid_reload = [
        main("Eski", on=1),
        main("Yeni", on=1, scraped_at=make_timestamp(1, "07:00"), menu_id=None),
    ]
    history = (
        [main("Köfte")] * 3
        + [main("Çay", menu_slug="drinks")] * 2
        + invalid_reload
        + [main("Temiz", on=2)]
    )
    menus_df, menu_types_df = read_tables(
        spark, make_dir(menu_history=history), "menu_history", "menu_types"
    )
    import_history(store, menus_df)
    clean_partition_files = store.menus.read([make_date(2)]).inputFiles()

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store.menus, "replace", raise_interrupt)
        repair_history(store, menu_types_df)
    for _ in range(2):
        repair_history(store, menu_types_df)
        assert_same_rows(
            store.menus.read().select("option_name"), [("Köfte",), ("Temiz",)]
        )
        assert_same_rows(
            store.quarantine.read().select("option_name", "disposition"),
            [("Köfte", "copy"), ("Çay", "unknown_slug")] * 2
            + [("Eski", "superseded"), ("Yeni", "null_menu_id")],
        )
    assert store.menus.read([make_date(2)]).inputFiles() == clean_partition_files


def test_repeat_rows_is_exact_across_chunk_boundaries(spark):
    repeated_df = repeat_rows(spark.range(8), F.col("id"), run_rows=3)
    assert Counter(row.id for row in repeated_df.collect()) == {
        n: n for n in range(1, 8)
    }


def test_repair_does_not_shuffle_valid_rows(spark, store, make_dir):
    # The names are random data, so shuffle compression cannot hide their size.
    history = [
        main(Random(n).randbytes(1_000).hex(), on=n % 4, branch_id=n % 5)
        for n in range(1_000)
    ]
    data_dir = make_dir(menu_history=history + history[:20])
    menus_df, menu_types_df = read_tables(spark, data_dir, "menu_history", "menu_types")
    import_history(store, menus_df)
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: repair_history(store, menu_types_df))
        < 400_000
    )
    assert_same_rows(store.menus.read(), menus_df.distinct())
    assert_same_rows(
        store.quarantine.read().select("option_name"),
        [(row["option_name"],) for row in history[:20]],
    )


def test_repair_preserves_rows_with_null_branch_id_or_scraped_at(spark, make_dir):
    history = [main("Şubesiz", branch_id=None), main("Çay", menu_id=None)]
    history += [main("Saatsiz", on=1, scraped_at=None)] * 2
    assert_same_rows(
        menu_history_repair(spark, make_dir(menu_history=history)).select(
            "option_name", "disposition"
        ),
        [
            ("Şubesiz", "kept"),
            ("Çay", "null_menu_id"),
            ("Saatsiz", "kept"),
            ("Saatsiz", "copy"),
        ],
    )


def test_duplicate_counts_are_exact_despite_hash_or_bitmap_collisions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BITMAP_WORDS", 1)
    rows = [
        ("a", None),
        (None, "a"),
        (None, None),
        (None, None),
        *((str(n % 180), "") for n in range(200)),
    ]
    df = spark.createDataFrame(rows, "first string, second string")
    assert_same_rows(
        skew.count_row_occurrences(df),
        [(*row, count) for row, count in Counter(rows).items()],
    )
