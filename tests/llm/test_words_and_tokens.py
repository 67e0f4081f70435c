import json
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from noontable.llm.arrays import iter_sorted_groups, iter_text_chunks
from noontable.llm.ranking import rank_within_key
from noontable.llm.tokenizing import Encoder
from noontable.llm.words import NON_ALPHANUMERIC_CHARS, TokenizedTexts
from tests.llm.corpus import BYTE_BPE_FILE, WORD_BPE_FILE, plain_ids, plain_words

EDGE_CASE_FRAGMENTS = [
    *"aAbs 1.,'!$#\n\t\r\0éİΣ漢̸́  \u0085<=",
    "  ",
    "'ll",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    | st.text(max_size=20),
    max_size=6,
)


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None)
def test_words_match_reference_and_ngram_hashes_do_not_collide(texts, ngram_size):
    words = TokenizedTexts(pa.array(["sliced off", *texts])[1:], NON_ALPHANUMERIC_CHARS)
    expected = list(map(plain_words, texts))
    assert words.phrases(words.offsets[:-1], words.offsets[1:]).to_pylist() == list(
        map(" ".join, expected)
    )
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for tokens in expected
        for start in range(len(tokens))
    ]
    hashes = words.gram_hashes(ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, WORD_BPE_FILE])
def test_cached_encoding_matches_full_text_encoding(vocabulary, name):
    encoder = Encoder(
        Path(vocabulary(name)).read_text(encoding="utf-8"), remembered_parts=50
    )

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, max_examples=400)
    def check_encoding(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
        encoded = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert encoded == [[*plain_ids(vocabulary(name), text), 7] for text in texts]

    check_encoding()


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding(
    vocabulary, tmp_path
):
    tokenizer_config = json.loads(
        Path(vocabulary(BYTE_BPE_FILE)).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(tokenizer_config))
    ids, _ = Encoder(json.dumps(tokenizer_config)).encode(pa.array(["Hello, world."]))
    assert ids.tolist() == plain_ids(str(tmp_path / "spaced.json"), "Hello, world.")


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["a" * 700, None, "b" * 5_000, "", "c"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts), 1_000)]
    assert len(chunks) > 2 and sum(chunks, []) == [text or "" for text in texts]


def test_sorted_groups_are_merged_across_batches():
    batches = [
        pa.record_batch({"key": np.array(keys, np.int64)})
        for keys in ([-3, 1], [], [1], [1, 2, 2])
    ]
    assert [
        group["key"].to_pylist() for group in iter_sorted_groups(batches, "key")
    ] == [[-3], [1, 1, 1], [2, 2]]


def test_ranks_are_contiguous_for_hot_key_and_independent_of_partitioning(spark):
    skewed_df = spark.range(900).selectExpr("if(id % 3 = 0, -1, id % 50) AS key", "id")
    ranks, repartitioned_ranks = (
        sorted(
            rank_within_key(df, "key", ["id"], 900)
            .select("row.key", "rank", "row.id")
            .collect()
        )
        for df in (skewed_df, skewed_df.repartition(7))
    )
    assert ranks == repartitioned_ranks and [
        rank for key, rank, _ in ranks if key == -1
    ] == list(range(300))
