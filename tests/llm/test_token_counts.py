import pytest

from noontable.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
    rollup_totals,
)
from noontable.sources.files import Folder
from tests.comparing import assert_same_rows
from tests.llm.corpus import BYTE_BPE_FILE, EDGE_CASE_ROWS, plain_ids

TOKEN_COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"
WEB = ("web", "en", "v1", 10, 40)
BOOK = ("books", "de", "v1", 7, 30)
UNKNOWN = (None, None, "v1", None, 5)


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), TOKEN_COUNTS_SCHEMA
    ).coalesce(1)


@pytest.fixture
def ledger(spark, tmp_path) -> TokenLedger:
    return TokenLedger(spark, str(tmp_path / "ledger"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_all_tokens_and_bytes_in_every_row(make_docs, vocabulary, rows):
    vocab_path = vocabulary(BYTE_BPE_FILE)
    assert_same_rows(
        count_tokens(make_docs(rows), vocab_path),
        [
            (
                doc_id,
                None,
                None,
                "byte_bpe_50k",
                len(plain_ids(vocab_path, text)),
                len((text or "").encode()),
            )
            for doc_id, text in rows
        ],
    )


def test_totals_reflect_inserts_updates_and_deletes_and_ignore_replays(ledger, counts):
    assert ledger.totals().isEmpty()
    batches = [
        build_insert_deltas(counts(WEB, WEB, BOOK, UNKNOWN)),
        build_update_deltas(counts(WEB), counts(("web", "en", "v2", 8, 40))),
        build_insert_deltas(counts()),
        build_delete_deltas(counts(BOOK)),
    ]
    assert [
        ledger.apply(deltas_df, batch_id)
        for batch_id, deltas_df in 2 * list(enumerate(batches))
    ] == [True] * 4 + [False] * 4
    unknown_totals = (None, None, "v1", 1, 0, 5)
    assert_same_rows(
        ledger.totals(),
        [("web", "en", "v1", 1, 10, 40), ("web", "en", "v2", 1, 8, 40), unknown_totals],
    )
    assert_same_rows(
        ledger.totals(0),
        [
            ("web", "en", "v1", 2, 20, 80),
            ("books", "de", "v1", 1, 7, 30),
            unknown_totals,
        ],
    )


def test_batch_interrupted_before_commit_is_applied_once_on_retry(
    ledger, counts, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "create_text", raise_interrupt)
        ledger.apply(build_insert_deltas(counts(WEB)), 0)
    assert ledger.totals().isEmpty() and ledger.apply(
        build_insert_deltas(counts(WEB)), 0
    )
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 1, 10, 40)])


def test_rejects_invalid_and_out_of_order_batches_without_committing(ledger, counts):
    ledger.apply(build_insert_deltas(counts(WEB)), 5)
    with pytest.raises(ValueError, match="never recorded"):
        ledger.apply(build_delete_deltas(counts(BOOK)), 6)
    with pytest.raises(ValueError, match="out of order"):
        ledger.apply(build_insert_deltas(counts(BOOK)), 4)
    assert ledger.batch_ids() == [5]


def test_ledger_works_as_foreach_batch_sink(spark, ledger, counts, tmp_path):
    for row in (WEB, WEB):
        counts(row).write.mode("append").parquet(str(tmp_path / "counts"))
        deltas_df = build_insert_deltas(
            spark.readStream.schema(TOKEN_COUNTS_SCHEMA).parquet(
                str(tmp_path / "counts")
            )
        )
        writer = deltas_df.writeStream.foreachBatch(ledger.apply).option(
            "checkpointLocation", str(tmp_path / "stream")
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert_same_rows(ledger.totals(), [("web", "en", "v1", 2, 20, 80)])


def test_rollup_distinguishes_null_keys_from_subtotals_and_separates_tokenizer_versions(
    counts,
):
    totals_df = rollup_totals(
        build_insert_deltas(
            counts(WEB, (None, "en", "v1", 1, 2), ("web", "en", "v2", 100, 40))
        )
    )
    assert_same_rows(
        totals_df.filter("tokenizer_version = 'v1'").select(
            "level", "source", "lang", "n_tokens"
        ),
        [
            ("source_lang", "web", "en", 10),
            ("source_lang", None, "en", 1),
            ("source", "web", None, 10),
            ("source", None, None, 1),
            ("lang", None, "en", 11),
            ("all", None, None, 11),
        ],
    )
