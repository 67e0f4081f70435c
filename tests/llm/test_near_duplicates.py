import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from noontable.llm import near_duplicates, queries, sketches
from noontable.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.building import load_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, lowercase_ascii, generate_words


def make_shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_near_duplicates(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles_by_id = {
        doc_id: make_shingles(text, shingle_size) for doc_id, text in rows
    }
    neighbors = defaultdict(list)
    for left_id, left in shingles_by_id.items():
        for right_id, right in shingles_by_id.items():
            if left_id < right_id and 5 * min(len(left), len(right)) >= 4 * max(
                len(left), len(right), 1
            ):
                if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                    neighbors[left_id].append(right_id)
                    neighbors[right_id].append(left_id)
    component_ids = {}
    for root in sorted(shingles_by_id):
        stack = [root]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingles_by_id.items()
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_words(rng, 1)[0]
    return words


def test_sketches_estimate_high_similarity_accurately_and_keep_pairs_at_threshold():
    errors = {}
    for num_shared in (160, 196):
        num_unique = (200 - num_shared) // 2
        texts = [
            " ".join(f"{n}-{w}" for w in range(start, start + num_shared + num_unique))
            for n in range(400)
            for start in (0, num_unique)
        ]
        signatures = sketches.signatures(
            pa.array(texts), 1, *sketches.choose_lsh_params(0.8)
        )
        bands, bit_sketches = (
            np.array(signatures.field(name).to_pylist()) for name in ("bands", "sketch")
        )
        distances = sketches.compute_hamming_distances(bit_sketches).diagonal(1)[::2]
        assert (bands[::2] == bands[1::2]).any(
            axis=1
        ).all() and distances.max() <= sketches.compute_max_hamming_distance(0.8)
        errors[num_shared] = sketches.estimate_similarity(distances) - num_shared / 200
        assert abs(errors[num_shared].mean()) < 0.005
    assert errors[196].std() < 0.012 and errors[160].std() < 0.032


@pytest.mark.parametrize("size, block_documents", [(2, 500), (2, 12), (5, 12)])
def test_clusters_match_brute_force(make_docs, size, block_documents):
    rng = Random(size)
    hot_doc = generate_words(rng, 120)
    chain = [generate_words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 12 // size))
    small_clusters = [
        apply_random_edits(rng, base, rng.randrange(6))
        for base in [generate_words(rng, 70) for _ in range(40)] * 3
    ]
    texts = (
        [
            apply_random_edits(rng, hot_doc, rng.randrange(24 // size))
            for _ in range(160)
        ]
        + [hot_doc] * 40
        + chain
        + small_clusters
    )
    rows = list(zip(rng.sample(range(-500, 5_000), len(texts)), map(" ".join, texts)))
    assert_same_rows(
        find_near_duplicates(make_docs(rows), size, 80, block_documents),
        brute_force_near_duplicates(rows, size),
    )


@pytest.fixture
def tile_rows(monkeypatch) -> list[int]:
    """Record the number of tile rows in each pass of the near-duplicate search."""
    original_links = near_duplicates._NearDuplicateSearch.links
    row_counts = []

    def links_spy(search, tiles):
        row_counts.append(tiles.count())
        return original_links(search, tiles)

    monkeypatch.setattr(near_duplicates._NearDuplicateSearch, "links", links_spy)
    return row_counts


@pytest.mark.parametrize(
    "with_original",
    [True, False],
    ids=["loose copies of an original", "pages of a template"],
)
def test_avoids_all_pairs_comparison_in_hot_bucket_of_dissimilar_documents(
    make_docs, tile_rows, with_original
):
    common_text = " ".join(generate_words(Random(9), 100))
    rows = [
        (n, common_text + "".join(f" own-{n}-{word}" for word in range(16)))
        for n in range(400)
    ]
    rows += [(999, common_text)] * with_original
    assert_same_rows(
        find_near_duplicates(make_docs(rows), block_documents=10),
        brute_force_near_duplicates(rows, 5),
    )
    within_blocks, across_blocks = tile_rows
    assert across_blocks <= within_blocks * with_original


def test_avoids_comparing_large_clusters_that_share_a_template(make_docs, tile_rows):
    template = " ".join(generate_words(Random(9), 100))
    originals = [
        template + "".join(f" group-{group}-{word}" for word in range(20))
        for group in range(3)
    ]
    near_copies = [f"{originals[n % 3]} own-{n}" for n in range(600)]
    distant_copies = [
        text + "".join(f" loose-{n}-{word}" for word in range(40))
        for n, text in enumerate(originals)
    ]
    rows = list(enumerate(near_copies + distant_copies))
    assert_same_rows(
        find_near_duplicates(make_docs(rows), block_documents=20),
        brute_force_near_duplicates(rows, 5),
    )
    within_blocks, across_blocks = tile_rows
    assert across_blocks <= within_blocks


def test_finds_pairs_at_exact_threshold_across_blocks_of_hot_bucket(make_docs):
    # Each pair shares 80 of 100 words, with the other 20 split between the two documents in every proportion.
    # A third of the pairs have one extra unshared word, which puts them just below the threshold.
    template = [f"common-{word}" for word in range(76)]
    rows = []
    for pair in range(126):
        shared_words = template + [f"pair-{pair}-{word}" for word in range(4)]
        unique_words = [
            f"own-{pair}-{word}" for word in range(20 + (pair // 21 % 3 == 0))
        ]
        rows += [
            " ".join(shared_words + unique_words[: pair % 21]),
            " ".join(shared_words + unique_words[pair % 21 :]),
        ]
    rows = list(enumerate(rows))
    assert_same_rows(
        find_near_duplicates(make_docs(rows), 1, 80, block_documents=4),
        brute_force_near_duplicates(rows, 1),
    )


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    make_docs,
):
    texts = [
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
        "Été",
        "été",
        " ÉTé\n",
        "x y",
        "x y",
    ]
    result_df = find_near_duplicates(make_docs(list(enumerate(texts))), shingle_words=2)
    assert [row.component_id for row in result_df.orderBy("doc_id").collect()] == [
        0,
        0,
        2,
        3,
        4,
        5,
        4,
        7,
        8,
    ]


def test_handles_edge_case_rows(make_docs):
    rows = [
        *EDGE_CASE_ROWS,
        (8, EDGE_CASE_ROWS[3][1] + " one more"),
        (9, None),
        (None, "The same short text."),
    ]
    texts_by_id = dict(row for row in reversed(rows) if row[0] is not None)
    expected = (
        brute_force_near_duplicates(list(texts_by_id.items()), 5)
        + [(None, 1, None, True)] * 2
    )
    assert_same_rows(find_near_duplicates(make_docs(rows)), expected)
    deduplicated_rows = [row for row in texts_by_id.items() if row[0] not in (6, 8)] + [
        row for row in rows if row[0] is None
    ]
    assert_same_rows(
        drop_near_duplicates(make_docs(rows)), make_docs(deduplicated_rows)
    )


def test_handles_empty_table(make_docs):
    assert find_near_duplicates(make_docs([])).isEmpty()


def test_query_clusters_corpus_by_two_word_shingles(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in load_rows(sample_dir, "documents")]
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir),
        brute_force_near_duplicates(rows, 2),
    )
