"""Test that Arrow batches sent to Python workers are limited to a few megabytes, regardless of pages per task."""

from collections.abc import Iterator

import pytest
from pyspark.sql import functions as F

from noontable.queries import menus, polls
from tests.building import branch, make_timestamp, make_valid_run, write_tables
from tests.comparing import assert_same_rows

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BRANCHES = range(1, 81)
EXPECTED_OPTIONS = [(name,) for n in BRANCHES for name in (f"Yemek {n}", "Cacık")]


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory) -> str:
    """Write synthetic pages, padded with whitespace to a total of 32 MB per page type."""
    pages = [
        page
        for n in BRANCHES
        for page in make_valid_run(2 * n, f"Yemek {n}", branch_id=n)
    ]
    padded_pages = [page | {"html": page["html"] + " " * 400_000} for page in pages]
    return write_tables(
        tmp_path_factory.mktemp("long"),
        page_captures=padded_pages,
        branches=list(map(branch, BRANCHES)),
    )


@pytest.fixture(autouse=True)
def refuse_large_batches(spark, monkeypatch) -> Iterator[None]:
    """Unset the session's batch size limit and fail any task that passes an Arrow UDF a batch over 5 MB."""
    original_arrow_udf = F.arrow_udf

    def size_checked_arrow_udf(func, return_type):
        def wrapper(batch):
            if batch.nbytes > 5 * 2**20:
                raise ValueError(f"A batch of {batch.nbytes} bytes")
            return func(batch)

        return original_arrow_udf(wrapper, return_type)

    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    monkeypatch.setattr(F, "arrow_udf", size_checked_arrow_udf)
    yield
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def test_preserves_user_configured_batch_limit(spark, set_conf, empty_dir):
    set_conf({MAX_BATCH_BYTES_KEY: "1000"})
    menus.menu_cards_extract(spark, empty_dir)
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "1000"


def test_snapshot_replace_day_limits_batch_size(spark, long_pages):
    assert_same_rows(
        menus.snapshot_replace_day(spark, long_pages).select("option_name"),
        EXPECTED_OPTIONS,
    )


def test_menu_cards_extract_limits_batch_size(spark, long_pages):
    assert_same_rows(
        menus.menu_cards_extract(spark, long_pages).select("capture_id"),
        [(2 * n,) for n in BRANCHES],
    )


def test_menu_options_extract_limits_batch_size(spark, long_pages):
    assert_same_rows(
        menus.menu_options_extract(spark, long_pages).select("option_name"),
        EXPECTED_OPTIONS,
    )


def test_menu_snapshot_limits_batch_size(spark, long_pages):
    assert_same_rows(
        menus.menu_snapshot(spark, long_pages).select("option_name"), EXPECTED_OPTIONS
    )


def test_morning_run_limits_batch_size(spark, long_pages):
    report_df = polls.morning_run(spark, long_pages, make_timestamp(0, "08:00"))
    assert_same_rows(
        report_df.select("branch_id", "today_rows", "poll_count"),
        [(n, 2, 1) for n in BRANCHES],
    )
