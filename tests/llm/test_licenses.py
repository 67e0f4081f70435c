import re
from itertools import combinations, pairwise
from random import Random

import pytest

from noontable.llm import licenses, queries
from noontable.llm.license_notices import LICENSE_PHRASES
from noontable.llm.licenses import find_matching_blocks, scan_licenses
from tests.building import load_rows
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpus import EDGE_CASE_ROWS, plain_words


def find_phrase_positions(text: str | None) -> list[tuple]:
    words = plain_words(text)
    phrases = [(phrase.split(), label) for phrase, label in LICENSE_PHRASES.items()]
    return [
        (start, label)
        for start in range(len(words))
        for tokens, label in phrases
        if words[start : start + len(tokens)] == tokens
    ]


@pytest.mark.parametrize(
    "percent, broadcast_bytes", [(50, licenses.BROADCAST_BYTES), (80, 0), (100, 0)]
)
def test_filters_keep_every_block_that_meets_threshold(
    spark, make_docs, monkeypatch, percent, broadcast_bytes
):
    monkeypatch.setattr(licenses, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(percent)

    def generate_sentence(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdef", [8, 5, 3, 2, 1, 1], k=rng.randint(0, max_words))
        )

    templates = [(f"t{index}", generate_sentence(14)) for index in range(25)]
    docs = [(doc_id, [generate_sentence(50) for _ in range(4)]) for doc_id in range(60)]
    expected = []
    for label, text in templates:
        template_bigrams = set(pairwise(text.split()))
        for doc_id, blocks in docs:
            for index, block in enumerate(blocks):
                overlap = len(template_bigrams & set(pairwise(block.split())))
                if template_bigrams and 100 * overlap >= percent * len(
                    template_bigrams
                ):
                    expected.append(
                        (doc_id, index, label, overlap / len(template_bigrams))
                    )
    templates_df = spark.createDataFrame(
        [*templates, templates[0], (None, "a a"), ("t", None)],
        "label string, text string",
    )
    result_df = find_matching_blocks(
        make_docs([(doc_id, ".\n".join(blocks)) for doc_id, blocks in docs]),
        templates_df,
        percent,
    )
    assert len(expected) > 100
    assert_same_rows(result_df, expected)


def test_detects_wrapped_or_reworded_notices_without_false_positives(make_docs):
    mit_notice = (
        "/* Permission is hereby granted, free of charge, to any\r\n * PERSON obtaining a copy of this program and\n"
        ' * associated documentation files (the "Software"), to deal\n * in the Software without restriction */'
    )
    cases = {
        f"Intro.\n{mit_notice}\n\nMore": (["mit"], 25 / 27),
        "Free software under the terms of the GNU Lesser General Public License.": (
            ["lgpl"],
            1.0,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 1.0),
        "(c) Someone. ALL RIGHTS RESERVED": (["all-rights-reserved"], 1.0),
        "All rights.\nReserved seats": ([], 0.0),
        "Submit license plates, éMIT license or MIT licensed": ([], 0.0),
        "the apache.\n\nLicense": (["apache"], 1.0),
    }
    result_df = scan_licenses(make_docs(list(enumerate(cases)))).select(
        "doc_id", "labels", "score"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *expected) for doc_id, expected in enumerate(cases.values())],
    )


def test_returns_one_result_per_edge_case_row(make_docs):
    extra_rows = [
        (7, "cc cc by cc by"),
        (None, "MIT_license"),
        (8, EDGE_CASE_ROWS[3][1] + " GNU General Public License"),
    ]
    rows = [*EDGE_CASE_ROWS, *extra_rows, extra_rows[0]]
    assert_same_rows(
        [
            (row.doc_id, row.n_words, list(map(tuple, row.places)))
            for row in scan_licenses(make_docs(rows)).collect()
        ],
        [
            (doc_id, len(plain_words(text)), find_phrase_positions(text))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    "searched_tokens, tokenized", [(licenses.SEARCHED_TOKENS, 1), (0, 4)]
)
def test_tokenizes_only_candidate_blocks(
    make_docs, monkeypatch, searched_tokens, tokenized
):
    captured_dfs = []
    original_tokens = licenses._tokens
    monkeypatch.setattr(licenses, "SEARCHED_TOKENS", searched_tokens)
    monkeypatch.setattr(
        licenses,
        "_tokens",
        lambda df, *keys: captured_dfs.append(df) or original_tokens(df, *keys),
    )
    docs = make_docs(
        [
            (1, "This is one of the days."),
            (2, "Go to the end.\nALL Rights,\nreserved.\nOf the rest"),
        ]
    )
    assert_same_rows(
        scan_licenses(docs).select("doc_id", "notices.block"), [(1, []), (2, [1])]
    )
    assert captured_dfs[-1].count() == tokenized


def test_matches_block_regardless_of_which_template_tokens_are_missing(
    spark, make_docs
):
    bigrams = list(pairwise(["Éa", "I", "𝒜b", "x\u00a0y", "longest", "9"]))
    subsets = list(combinations(bigrams, 3))
    docs = make_docs(
        [
            (doc_id, " z ".join(map("_-".join, subset)))
            for doc_id, subset in enumerate(subsets)
        ]
    )
    template_df = spark.createDataFrame(
        [("t", "ÉA i 𝒜B X\u00a0Y Longest 9")], "label string, text string"
    )
    assert_same_rows(
        find_matching_blocks(docs, template_df, 60),
        [(doc_id, 0, "t", 0.6) for doc_id in range(len(subsets))],
    )


def test_counts_words_for_any_text_length_with_null_or_duplicate_ids(make_docs):
    all_latin1_chars = "".join(f"{chr(code)}É" for code in range(256))
    texts = [
        None,
        " .\n",
        all_latin1_chars,
        *(" " + ", ".join(["Wö𝒜d"] * count) for count in range(100)),
    ]
    rows = [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    assert_same_rows(
        scan_licenses(make_docs(rows)).select("doc_id", "n_words", "score"),
        [(doc_id, len(plain_words(text)), 0.0) for doc_id, text in rows],
    )


def test_handles_empty_tables(spark, make_docs):
    assert scan_licenses(make_docs([])).isEmpty()
    result_df = scan_licenses(
        make_docs([(1, "MIT License")]),
        licenses.load_default_templates(spark).limit(0),
        phrases={},
    )
    assert result_df.collect() == [(1, 2, [], [], [], 0.0)]


def test_query_locates_every_phrase_without_python_udfs(spark, sample_dir):
    expected = []
    for row in load_rows(sample_dir, "documents"):
        matches = dict(find_phrase_positions(row["text"]))
        bounds = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted(set(matches.values())))
        expected.append(
            (
                row["doc_id"],
                len(plain_words(row["text"])),
                len(matches),
                *bounds,
                labels,
            )
        )
    result_df = queries.license_labels(spark, sample_dir)
    assert_same_rows(result_df.drop("labels", "score"), expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in result_df.collect()
    )
    assert not re.search("Python|Arrow|Pandas|RDD", get_query_plan(result_df))
