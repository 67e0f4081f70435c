import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from noontable.llm.fingerprints import (
    DIGEST_BYTES,
    TREE_LEVELS,
    find_changed_documents,
    compare_trees,
    fingerprint_documents,
    build_merkle_tree,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


def compare_text_pairs(spark, pairs: list[tuple]) -> list:
    pairs_df = spark.createDataFrame(pairs, "old string, new string")
    return [
        row[0]
        for row in pairs_df.select(
            compare_trees(build_merkle_tree("old"), build_merkle_tree("new"))
        ).collect()
    ]


def test_root_hashes_match_if_and_only_if_texts_match(make_docs):
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [
                "a\nb",
                "a\n\nb",
                "b\na",
                "a\nb\n",
                "\na\nb",
                "ab",
                "A\nb",
                ". a.b ?! . c",
            ],
            100,
        )
    )
    trees = [row.tree for row in fingerprint_documents(make_docs(rows)).collect()]
    texts = [text or "" for _, text in rows]
    roots = [tree.root for tree in trees]
    assert (
        len(set(texts)) == len(set(roots)) == len(set(zip(texts, roots, strict=True)))
    )
    assert [{tree[level].bounds[-1] for level in TREE_LEVELS} for tree in trees] == [
        {len(text)} for text in texts
    ]


def test_insertion_changes_only_its_section_and_headings_start_sections(make_docs):
    lines = [f"Line {n}\n" for n in range(400)]
    texts = [
        "".join(lines),
        "".join([*lines[:7], "New\n", *lines[7:]]),
        "# One\n## Two\n### Three",
    ]
    sections = [
        row.tree.sections
        for row in fingerprint_documents(make_docs([*enumerate(texts)])).collect()
    ]
    old_digests, new_digests = (
        set(np.frombuffer(level.digests, f"S{DIGEST_BYTES}")) for level in sections[:2]
    )
    assert len(old_digests) > 30 and len(old_digests - new_digests) <= 1
    assert sections[2].bounds == [0, 6, 13, 22]


def test_edit_spans_use_code_point_offsets(spark):
    cases = {
        ("é👍\nold\nend", "é👍\nnewer\nmore\nend"): (
            False,
            12 / 27,
            [(3, 7)],
            [(3, 14)],
        ),
        ("a\nb\nc\n", "a\nc\n"): (False, 0.8, [(2, 4)], []),
        ("a\na\n", "a\n"): (False, 4 / 6, [(2, 4)], []),
        ("a\nb\n", "b\na\n"): (False, 1.0, [], []),
        ("One. Two! Six", "One. Ten! Six"): (False, 8 / 13, [(5, 10)], [(5, 10)]),
        (None, ""): (True, 1.0, [], []),
        ("", "a"): (False, 0.0, [], [(0, 1)]),
    }
    for diff, (is_equal, similarity, removed, added) in zip(
        compare_text_pairs(spark, list(cases)), cases.values()
    ):
        assert tuple(diff) == (is_equal, pytest.approx(similarity), removed, added)


def test_tree_diff_matches_brute_force_sentence_diff(spark):
    rng, pairs = Random(2), []
    for _ in range(40):
        lines = (generate_text(rng, 150) + "\n").splitlines(keepends=True)
        edited = (
            rng.choices([line, "", "New " + line, rng.choice(lines)], [20, 1, 1, 1])[0]
            for line in lines
        )
        pairs.append(("".join(lines), "".join(edited)))
    for (old, new), diff in zip(pairs, compare_text_pairs(spark, pairs)):
        old_sentences, new_sentences = (
            Counter(re.findall(r".+?\.\s", text)) for text in (old, new)
        )
        removed = "".join(old[start:end] for start, end in diff.removed)
        assert Counter(re.findall(r".+?\.\s", removed)) == old_sentences - new_sentences
        assert diff.likeness == pytest.approx(
            2
            * len("".join((old_sentences & new_sentences).elements()))
            / len(old + new)
        )


def test_snapshot_diff_reports_edited_removed_and_added_documents(make_docs):
    old_df = fingerprint_documents(
        make_docs([*EDGE_CASE_ROWS, (20, "a\nb"), (21, "gone")])
    )
    new_df = fingerprint_documents(
        make_docs([*reversed(EDGE_CASE_ROWS), (20, "a\nc"), (22, None)])
    )
    edit_spans = [{"start": 2, "end": 3}]
    assert_same_rows(
        find_changed_documents(old_df, new_df),
        [
            (20, "edited", 2 / 3, edit_spans, edit_spans),
            (21, "removed", None, None, None),
            (22, "added", None, None, None),
        ],
    )
    assert find_changed_documents(*[fingerprint_documents(make_docs([]))] * 2).isEmpty()
