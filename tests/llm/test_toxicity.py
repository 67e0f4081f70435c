"""Tests for toxicity scoring and filtering. All insults and their obfuscated forms here are synthetic test data."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from noontable.llm import queries
from noontable.llm.arrays import sizes_to_offsets
from noontable.llm.character_model import (
    NUM_SYMBOLS,
    count_ngrams,
    gram_costs,
    encode_ngrams,
    encode_symbols,
)
from noontable.llm.deobfuscation import Lattice, deobfuscate, viterbi
from noontable.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_noisy_or,
    fit_toxicity_model,
)
from tests.building import load_rows
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    copy_corpus_with_flipped_labels,
)

INSULTS = ["idiot", "moron", "stupid", "loser", "fool"]


def generate_labelled_texts() -> list[tuple]:
    rng = Random(4)
    return [
        (
            n,
            f"{generate_text(rng, 3)} {' '.join(rng.sample(INSULTS, rng.randint(1, 2) * (n % 4 == 0)))} {generate_text(rng, 3)}",
        )
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def model(spark, make_docs) -> ToxicityModel:
    edge_case_labels = [(0, 1), (1, 1), (2, None), (None, 1), (3, 7), (10**9, 1)]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(600)] + edge_case_labels,
        "doc_id long, label int",
    )
    return fit_toxicity_model(
        make_docs(generate_labelled_texts() + [(5, None), (None, "")]),
        labels,
        max_examples=500,
    )


def test_character_model_uses_all_texts_and_probabilities_sum_to_one(model):
    expected_costs = gram_costs(
        count_ngrams(pa.array([text for _, text in generate_labelled_texts()]))
    )
    assert np.array_equal(model.gram_costs, expected_costs)
    assert np.exp(-expected_costs.reshape(-1, NUM_SYMBOLS)[1:]).sum(
        axis=1
    ) == pytest.approx(1, abs=1e-3)


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(0)
    offsets = sizes_to_offsets(rng.integers(1, 4, 120))
    arc_outputs = rng.choice([*b"idotmrn ", -1], offsets[-1]).astype(np.int32)
    lattice = Lattice(
        np.arange(120),
        offsets,
        arc_outputs,
        rng.uniform(0, 5, offsets[-1]).astype(np.float32),
    )

    def compute_path_cost(arcs) -> float:
        emitted = arc_outputs[[arc for arc in arcs if arc_outputs[arc] >= 0]]
        return (
            lattice.costs[list(arcs)].sum()
            + model.gram_costs[encode_ngrams(encode_symbols(emitted))].sum()
        )

    lengths = np.array([1, 4, 7] * 10)
    starts = sizes_to_offsets(lengths)[:-1]
    best_arcs = viterbi(
        lattice, starts, lengths, np.zeros(30, np.int32), model.gram_costs
    )
    for start, end in zip(starts, starts + lengths):
        paths = product(*map(range, offsets[start:end], offsets[start + 1 : end + 1]))
        assert compute_path_cost(best_arcs[start:end]) == pytest.approx(
            min(map(compute_path_cost, paths)), rel=1e-5
        )


def test_deobfuscate_restores_obfuscated_words_and_preserves_ordinary_text(model):
    cases = {
        "1d10t M0R0N $tup!d l0$3r": "idiot moron stupid loser",
        "mi i d i o t, s.t.u.p.i.d m - o - r - o - n": "mi idiot, stupid moron",
        "s t u p i d f o o l": "stupid fool",
        "idiooooot!! fooooool l0000ser": "idiot!! fool loser",
        "1 d 1 0 t st*pid": "idiot stupid",
        "Baren 2024, $15 (3.5%) tolmi!": "baren 2024, $15 (3.5%) tolmi!",
        "": "",
        "漢字 👍\n": "漢字 👍\n",
    }
    assert deobfuscate(pa.array(cases), model.gram_costs).to_pylist() == list(
        cases.values()
    )


def test_deobfuscate_fully_decodes_long_ambiguous_text(model):
    (decoded,) = deobfuscate(
        pa.array(["a1*|" * 30_000 + " 1d10t"]), model.gram_costs
    ).to_pylist()
    assert decoded.endswith(" idiot")


def test_noisy_or_fit_reaches_maximum_likelihood_weights_even_for_strong_terms():
    term_ids = np.repeat([0, 1], [5_000, 30])
    offsets = np.arange(5_031)
    weights, base_weight = fit_noisy_or(
        term_ids, offsets, np.array([0, 9]), clean_examples=10**6
    )
    assert (
        -np.expm1(-weights) == pytest.approx([5_000 / 5_001, 30 / 40])
        and base_weight < 1e-9
    )


def test_benign_word_counts_as_toxic_when_repeated(spark, make_docs):
    rng = Random(8)
    docs = make_docs(
        [
            (n, generate_text(rng, 8) + " sheep" * (1 + 2 * (n % 4 == 0)))
            for n in range(200)
        ]
    )
    model = fit_toxicity_model(
        docs, spark.range(160).selectExpr("id AS doc_id", "int(id % 4 = 0) AS label")
    )
    assert sorted(row.doc_id for row in drop_toxic(docs, model).collect()) == [
        n for n in range(200) if n % 4
    ]


def test_drops_obfuscated_insults_and_keeps_edge_case_rows(make_docs, model):
    toxic_rows = [
        (20, "1d10t"),
        (20, "Baren m o r o n tolmi."),
        (None, "stuuuupid"),
        (21, EDGE_CASE_ROWS[3][1] + " l0s3r"),
    ]
    assert_same_rows(
        drop_toxic(make_docs(EDGE_CASE_ROWS + toxic_rows), model),
        make_docs(EDGE_CASE_ROWS),
    )
    scores = [
        row[0] for row in make_docs(EDGE_CASE_ROWS).select(model.score()).collect()
    ]
    assert 0 <= scores[0] == scores[1] == min(scores)


@pytest.mark.parametrize(
    "rows, label",
    [([], 1), (EDGE_CASE_ROWS[:3], 0)],
    ids=["no documents", "no toxic example"],
)
def test_scores_zero_without_toxic_training_examples(spark, make_docs, rows, label):
    model = fit_toxicity_model(
        make_docs(rows), spark.createDataFrame([(1, label)], "doc_id long, label int")
    )
    assert make_docs([(1, "idiot")]).select(model.score()).first()[0] == 0
    assert drop_toxic(make_docs([]), model).isEmpty()


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    true_labels = {
        row["doc_id"]: row["toxic"] for row in load_rows(sample_dir, "labels")
    }
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in scores
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((0, 1)) <= 1 and outcomes.count((1, 1)) > outcomes.count(
        (1, 0)
    )
    flipped_dir = copy_corpus_with_flipped_labels(
        sample_dir, tmp_path, {row.doc_id for row in scores if row.held_out}
    )
    assert_same_rows(queries.toxicity_scores(spark, flipped_dir), scores)
