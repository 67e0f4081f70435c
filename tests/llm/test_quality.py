"""Tests for quality scoring and filtering. All low-quality texts here are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from noontable.llm import queries
from noontable.llm.documents import sample_labels
from noontable.llm.quality import (
    PASSING_SCORE,
    fit_bradley_terry,
    calibrate_threshold,
    drop_low_quality,
    fit_quality_model,
    fit_ranker,
    sample_preference_pairs,
)
from noontable.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from tests.building import load_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    copy_corpus_with_flipped_labels,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_noisy_text(rng: Random, noise_rate: float) -> str:
    return " ".join(
        word + "###" * (rng.random() < noise_rate)
        for word in generate_text(rng, 30).split(" ")
    )


def test_computes_statistics_for_short_and_empty_text():
    stats, empty_stats = compute_text_statistics(pa.array(["Go go go go!\n12 <b>", ""]))
    assert {
        name: value for name, value in zip(STATISTIC_NAMES, stats) if value
    } == pytest.approx(
        {
            "upper_case": 1 / 19,
            "digits": 2 / 19,
            "exclamations": 1 / 19,
            "markup": 2 / 19,
            "line_breaks": 1 / 19,
            "log_words": np.log(7),
            "log_word_bytes": np.log(1 + 14 / 6),
            "short_words": 1,
            "stutters": 2 / 6,
            "repeated_words": 2 / 6,
        }
    )
    assert not empty_stats.any()


def test_bradley_terry_fit_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ weights))
    assert fit_bradley_terry(
        differences * np.where(first_wins, 1, -1)[:, None]
    ) == pytest.approx(weights, abs=0.08)


def test_ranker_orders_unseen_texts_and_quantile_threshold_filters_them(
    spark, make_docs
):
    rng = Random(5)
    docs = make_docs([(n, generate_noisy_text(rng, n / 100)) for n in range(100)])
    pairs = [tuple(sorted(rng.sample(range(100), 2))) for _ in range(900)] + [
        (None, 1),
        (1, 777),
        (3, 3),
    ]
    ranker = fit_ranker(
        docs,
        spark.createDataFrame(pairs, "winner_id long, loser_id long"),
        max_pairs=800,
    )
    unseen_rows = [(n, generate_noisy_text(rng, n / 4)) for n in range(5)]
    corpus = make_docs(unseen_rows + [(5, unseen_rows[2][1])] * 5)
    for drop_fraction, expected_count in [
        (0, 10),
        (0.2, 8),
        (0.5, 8),
        (0.8, 2),
        (1, 0),
    ]:
        ids = [
            row.doc_id
            for row in drop_low_quality(
                corpus, calibrate_threshold(corpus, ranker, drop_fraction)
            ).collect()
        ]
        assert sorted(ids) == sorted([0, 1, 2, 5, 5, 5, 5, 5, 3, 4][:expected_count])


def test_sampling_excludes_invalid_labels_and_limits_pairs_per_example(spark):
    edge_case_labels = [(0, 0), (1, 0), (900, None), (None, 1), (901, 5)]
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(200)] + edge_case_labels, LABELS_SCHEMA
    )
    assert dict(sample_labels(labels).collect()) == {
        n: n % 2 for n in range(200) if n != 1
    }
    pairs = sample_preference_pairs(sample_labels(labels, 50), opponents=3).collect()
    assert len(pairs) == 150 and all(
        (winner % 2, loser % 2) == (1, 0) for winner, loser in pairs
    )


def test_edge_case_rows_are_scored_by_text_only(spark, make_docs):
    rng = Random(6)
    rows = [(n, generate_noisy_text(rng, 0.8 * (n % 5 == 0))) for n in range(100, 200)]
    labels = spark.createDataFrame(
        [(n, int(n % 5 > 0)) for n in [1, 7, *range(100, 200)]], LABELS_SCHEMA
    )
    model = fit_quality_model(make_docs(rows + EDGE_CASE_ROWS), labels)
    assert_same_rows(
        drop_low_quality(make_docs(rows), model),
        make_docs([row for row in rows if row[0] % 5]),
    )
    scores = [
        row[0]
        for row in make_docs(EDGE_CASE_ROWS + rows).select(model.score()).collect()
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[4] == scores[6]
    )
    assert np.mean(np.array(scores) < PASSING_SCORE) == model.rejected_share


@pytest.mark.parametrize(
    "rows, labels",
    [([], [(1, 0)]), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(1, 0), (2, 0)])],
)
def test_keeps_all_rows_when_a_label_class_is_missing(spark, make_docs, rows, labels):
    model = fit_quality_model(
        make_docs(rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert drop_low_quality(make_docs(rows), model).count() == len(rows)


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    true_labels = {
        row["doc_id"]: row["quality"] for row in load_rows(sample_dir, "labels")
    }
    is_correct = [
        true_labels[row.doc_id] == row.predicted
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    assert len(is_correct) > 80 and np.mean(is_correct) > 0.97
    flipped_dir = copy_corpus_with_flipped_labels(
        sample_dir, tmp_path, {row.doc_id for row in scores if row.held_out}
    )
    assert_same_rows(queries.quality_scores(spark, flipped_dir), scores)
