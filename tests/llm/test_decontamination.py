from collections import defaultdict
from hashlib import sha256
from random import Random

import pyarrow as pa
import pytest

from noontable.llm import decontamination, queries
from noontable.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    fingerprint_windows,
)
from noontable.llm.words import NON_ALPHANUMERIC_CHARS, TokenizedTexts
from noontable.operators import skew
from tests.building import load_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_words, plain_words


@pytest.fixture
def make_items(spark):
    return lambda rows: spark.createDataFrame(
        rows, "item_id bigint, text string"
    ).selectExpr("*", "1 AS words")


def brute_force_contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_window[tuple(words[start : start + 13])].add(item_id)
    rows = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = plain_words(text), set(), set()
        for size in set(map(len, item_ids_by_window)):
            for start in range(len(words) - size + 1):
                if (window := tuple(words[start : start + size])) in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_window[window]
        boundaries = sorted(
            hit_positions ^ {position + 1 for position in hit_positions}
        )
        spans = [
            {"start": start, "end": end}
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                spans,
                sorted(matched_ids - {None}),
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return rows


def test_winnowing_keeps_about_a_quarter_of_hashes():
    _, fingerprints = fingerprint_windows(
        TokenizedTexts(
            pa.array([" ".join(generate_words(Random(0), 20_000))]),
            NON_ALPHANUMERIC_CHARS,
        ),
        13,
    )
    assert len(set(fingerprints)) / 20_000 == pytest.approx(2 / 8, abs=0.01)


@pytest.mark.parametrize(
    "filter_cells",
    [decontamination.MAX_FILTER_CELLS, 1],
    ids=["sparse filter", "full filter"],
)
def test_finds_every_occurrence_of_every_window(
    make_docs, make_items, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = Random(3)
    passages = [generate_words(rng, size) for size in (1, 2, 5, 12, 13, 14, 30, 30)] + [
        ["la"] * 20,
        ["ab", "cd"] * 9,
    ]
    passages.append(passages[7][10:] + generate_words(rng, 9))
    items = [
        *enumerate(map(" ".join, passages)),
        (7, " ".join(passages[7])),
        (20, None),
        (21, "?!"),
        (None, "no id"),
    ]
    docs = [(999, "No-id!"), (998, "la " * 200)]
    for doc_id in range(150):
        words = []
        for passage in rng.choices(passages, k=3):
            words += (
                generate_words(rng, rng.choice([0, 0, 3, 60]))
                + passage[rng.choice([0, 0, 1, 17, 18]) :]
            )
        docs.append(
            (
                doc_id,
                "".join(
                    rng.choice([word, word.upper()]) + rng.choice([" ", ",\n"])
                    for word in words
                ),
            )
        )
    assert_same_rows(
        find_contamination(make_docs(docs), make_items(items)),
        brute_force_contamination(docs, items),
    )


@pytest.mark.parametrize(
    "docs, items",
    [
        (
            EDGE_CASE_ROWS,
            [(1, "same SHORT text"), (2, "second"), (3, EDGE_CASE_ROWS[3][1][-400:])],
        ),
        (EDGE_CASE_ROWS, []),
        ([], [(1, "a")]),
    ],
    ids=["odd", "no items", "no documents"],
)
def test_handles_edge_case_rows_and_empty_tables(make_docs, make_items, docs, items):
    actual = (
        find_contamination(make_docs(docs), make_items(items)).toArrow().to_pylist()
    )
    assert sorted(str(tuple(row.values())) for row in actual) == sorted(
        map(str, brute_force_contamination(docs, items))
    )


@pytest.mark.parametrize(
    "broadcast_keys", [skew.BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"]
)
def test_drops_documents_with_at_least_five_percent_overlap(
    make_docs, make_items, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    retained_rows = [
        (1, "leak" + " word" * 20),
        (2, "clean"),
        (None, "clean"),
        (3, None),
    ]
    contaminated_rows = [(2, "leak" + " word" * 19), (None, "leak")]
    assert_same_rows(
        drop_contaminated(
            make_docs(retained_rows + contaminated_rows), make_items([(1, "Leak")])
        ),
        make_docs(retained_rows),
    )


def test_query_hashes_matched_item_ids_per_document(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in load_rows(sample_dir, "documents")]
    items = [
        (row["item_id"], row["text"]) for row in load_rows(sample_dir, "benchmark")
    ]
    expected = [
        (
            *counts,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, _, item_ids, contaminated in brute_force_contamination(docs, items)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, sample_dir), expected)
