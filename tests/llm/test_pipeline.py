"""End-to-end tests on a synthetic corpus with injected low-quality, toxic, duplicate and contaminated documents."""

from random import Random

import numpy as np
import pytest

import corpus_pipeline
from noontable.llm.documents import read_corpus_table
from noontable.sources.scratch import materialize
from tests.llm.corpus import BYTE_BPE_FILE, plain_ids, generate_text, write_corpus

# Document IDs that each filtering stage must remove, in stage order.
INJECTED_ID_RANGES = [
    range(200, 240),
    range(240, 280),
    range(280, 290),
    range(290, 295),
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> tuple[str, list[str]]:
    rng = Random(7)
    passage, texts = generate_text(rng, 4), [generate_text(rng, 25) for _ in range(200)]
    texts += [generate_text(rng, 25).upper().replace(" ", "!! ") for _ in range(40)]
    texts += [
        f"{generate_text(rng, 12)} {insult} {generate_text(rng, 12)}"
        for insult in ["idiot", "moron"] * 19 + ["1d10t", "m0r0n"]
    ]
    texts += texts[:5] + [text + " One more." for text in texts[5:10]]
    texts += [f"{generate_text(rng, 20)} {passage}" for _ in range(5)]
    # This text's only near-duplicate is toxic and is dropped before deduplication, so this one must be kept.
    texts.append(texts[240].replace(" idiot", ""))
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[{"doc_id": n, "text": text} for n, text in enumerate(texts)],
        labels=[
            {
                "doc_id": n,
                "quality": int(n not in INJECTED_ID_RANGES[0]),
                "toxic": int(n in INJECTED_ID_RANGES[1]),
            }
            for n in range(275)
        ],
        benchmark=[{"item_id": 1, "text": passage}],
    )
    return data_dir, texts


def test_each_filter_removes_only_its_injected_rows_and_preserves_schema(spark, corpus):
    data_dir, texts = corpus
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "*", "1 AS score", "2 AS key", "3 AS row"
    )
    expected_dtypes = docs.dtypes
    remaining_ids = set(range(len(texts)))
    for (_, stage), injected_ids in zip(corpus_pipeline.STAGES, INJECTED_ID_RANGES):
        docs, remaining_ids = materialize(
            stage(spark, docs, data_dir)
        ), remaining_ids - set(injected_ids)
        assert docs.dtypes == expected_dtypes and sorted(
            row.doc_id for row in docs.collect()
        ) == sorted(remaining_ids)


def test_run_packs_every_token_of_clean_documents(spark, vocabulary, corpus):
    data_dir, texts = corpus
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4")
        )
    assert tokens_by_doc == {
        n: [*plain_ids(vocabulary(BYTE_BPE_FILE), texts[n]), 0]
        for n in [*range(200), 295]
    }


@pytest.mark.parametrize("texts", [[], [None, "", None]], ids=["no rows", "no texts"])
def test_cli_writes_sequences_without_labels_or_texts(
    spark, vocabulary, tmp_path, texts
):
    data_dir = write_corpus(
        tmp_path,
        documents=[{"doc_id": n or None, "text": text} for n, text in enumerate(texts)],
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "sequences")])
    output_rows = (
        spark.read.parquet(str(tmp_path / "sequences"))
        .select("token_ids", "lengths")
        .collect()
    )
    assert output_rows == ([(bytes(4 * 1024), [1, 1, 1])] if texts else [])
