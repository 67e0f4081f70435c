import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noontable.llm import queries
from noontable.llm.packing import (
    PackingPattern,
    tokenize_into_pieces,
    pack_pieces,
    plan_packing_patterns,
    assemble_sequences,
)
from tests.building import load_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import BYTE_BPE_FILE, EDGE_CASE_ROWS, plain_ids


def validate_and_group_sequences(pieces: list, capacity: int) -> dict[int, list]:
    """Group pieces by sequence in offset order, asserting that there are no overlaps or gaps."""
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sum(
                previous.length for previous in pieces_by_sequence[piece.sequence_id]
            )
            <= capacity - piece.length
        )
        pieces_by_sequence[piece.sequence_id].append(piece)
    assert sorted(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    return pieces_by_sequence


def test_fills_shortest_packs_first():
    assert plan_packing_patterns({7: 2, 6: 3, 3: 4, 1: 1}, 10) == [
        PackingPattern(10, (7, 3), 1),
        PackingPattern(9, (6, 3), 3),
        PackingPattern(8, (7, 1), 1),
    ]


def test_packs_huge_count_of_equal_length_pieces_tightly():
    assert plan_packing_patterns({100: 10**12 + 3}, 1024) == [
        PackingPattern(1000, (100,) * 10, 10**11),
        PackingPattern(300, (100,) * 3, 1),
    ]


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 40)))
@settings(deadline=None)
def test_plan_matches_naive_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        pack_sizes.sort()
        pack_sizes.append(
            length
            + (pack_sizes.pop(0) if pack_sizes and pack_sizes[0] + length <= 32 else 0)
        )
    patterns = plan_packing_patterns(histogram, 32)
    assert sorted(
        sum(pattern.lengths) for pattern in patterns for _ in range(pattern.count)
    ) == sorted(pack_sizes)
    assert (
        Counter(
            length for pattern in patterns for length in pattern.lengths * pattern.count
        )
        == histogram
    )
    assert len(patterns) <= 2 * len(histogram)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        plan_packing_patterns({length: 1}, 10)


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS + [(n, "A hot text") for n in range(100, 400)], []],
    ids=["odd", "empty"],
)
def test_every_token_is_in_exactly_one_piece_of_a_padded_sequence(
    make_docs, vocabulary, rows
):
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_docs(rows), vocabulary(BYTE_BPE_FILE), 0, 64
        ).selectExpr("*", "'old' AS offset"),
        64,
    )
    pieces = packed_df.collect()
    encoded = [
        (doc_id, np.array([*plain_ids(vocabulary(BYTE_BPE_FILE), text), 0], "<u4"))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [
            (piece.doc_id, piece.start, piece.doc_tokens, piece.token_ids)
            for piece in pieces
        ],
        [
            (doc_id, start, len(ids), ids[start : start + 64].tobytes())
            for doc_id, ids in encoded
            for start in range(0, len(ids), 64)
        ],
    )
    pieces_by_sequence = validate_and_group_sequences(pieces, 64)
    sequences = assemble_sequences(packed_df, pad_id=9, capacity=64).collect()
    assert len(sequences) == len(pieces_by_sequence)
    for sequence in sequences:
        sequence_pieces = pieces_by_sequence[sequence.sequence_id]
        assert (
            sequence.token_ids
            == (
                b"".join(piece.token_ids for piece in sequence_pieces)
                + b"\x09\0\0\0" * 64
            )[: 4 * 64]
        )
        assert list(zip(sequence.doc_ids, sequence.lengths)) == [
            (piece.doc_id, piece.length) for piece in sequence_pieces
        ]


def test_query_packs_corpus_with_little_padding(spark, vocabulary, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in load_rows(sample_dir, "documents")}
    token_ids = {
        doc_id: np.array([*plain_ids(vocabulary(BYTE_BPE_FILE), text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    total_tokens = sum(piece.length for piece in pieces)
    assert (
        total_tokens
        == sum(map(len, token_ids.values()))
        > 0.98 * 1024 * len(validate_and_group_sequences(pieces, 1024))
    )
