"""Score texts for toxicity after deobfuscating them.

Texts are restored by `deobfuscation`, using a character model of the whole corpus. The classifier is a noisy-OR
over words and word stems: each learned term independently makes a text toxic with some probability, so a single
insult is not diluted by a long clean text around it. Frequent repetition of a term is a separate feature, which
catches words that are harmless in occasional use. There is no built-in word list.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.llm.arrays import (
    make_list_array,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    segment_value_counts,
    segment_sum,
)
from noontable.llm.character_model import fit_character_model
from noontable.llm.deobfuscation import deobfuscate, deobfuscate_column
from noontable.llm.documents import MAX_EXAMPLES, deduplicate_by_id, sample_labels
from noontable.llm.words import NON_ALPHANUMERIC_CHARS, TokenizedTexts
from noontable.sources.scratch import materialize_measured

TOXICITY_THRESHOLD = 0.5
# A word's terms are the word itself and its prefixes of these byte lengths.
STEM_BYTE_LENGTHS = range(4, 8)
# A term is frequent in a text if it repeats and occurs at least once per this many terms (about 200 words).
FREQUENT_TERM_INVERSE_RATE = 600
MAX_TERMS = 20_000

# Thresholds for a candidate term: the number of toxic examples containing it, and its log-likelihood ratio.
_MIN_SUPPORT = 3
_MIN_EVIDENCE = 6.0
# Pseudocount of clean examples added to each term, which drives redundant weights to zero.
_CLEAN_PRIOR = 1.0
_NUM_ITERATIONS = 100
_TERM_FILTER_BITS = 20


def _hash_words_and_stems(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and stems, including duplicates, and each text's offsets into them."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC_CHARS)
    stem_counts = np.clip(
        words.sizes - STEM_BYTE_LENGTHS.start + 1, 0, len(STEM_BYTE_LENGTHS)
    )
    term_offsets = sizes_to_offsets(stem_counts + 1)
    terms = np.empty(term_offsets[-1], np.uint64)
    # Invert the hash to distinguish a whole word from a stem with the same spelling.
    terms[term_offsets[:-1]] = ~words.hashes
    stem_sizes = concat_ranges(STEM_BYTE_LENGTHS.start, stem_counts)
    terms[concat_ranges(term_offsets[:-1] + 1, stem_counts)] = words.hash_bytes(
        words.starts.repeat(stem_counts), stem_sizes
    )
    return terms.view(np.int64), term_offsets[words.offsets]


def _extract_terms(
    texts: pa.Array, term_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct terms and offsets, optionally prefiltered by looking up their low bits in `term_filter`."""
    terms, offsets = _hash_words_and_stems(texts)
    terms_per_text = np.diff(offsets)
    if term_filter is not None:
        passes_filter = term_filter[terms & len(term_filter) - 1]
        terms = terms[passes_filter]
        offsets = sizes_to_offsets(segment_sum(passes_filter, offsets))
    terms, offsets, counts = segment_value_counts(terms, offsets)
    is_frequent = (counts > 1) & (
        counts * FREQUENT_TERM_INVERSE_RATE >= terms_per_text.repeat(np.diff(offsets))
    )
    # Derive the frequent-term feature by flipping a high bit, so it passes the same filters as the original term.
    all_terms = np.insert(
        terms, np.flatnonzero(is_frequent), terms[is_frequent] ^ 2**62
    )
    return all_terms, offsets + sizes_to_offsets(segment_sum(is_frequent, offsets))


def _lookup_known_terms(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each text's terms in the sorted `vocabulary`, and each text's offsets into those indices."""
    term_filter = np.zeros(2**_TERM_FILTER_BITS, bool)
    term_filter[vocabulary & len(term_filter) - 1] = True
    terms, offsets = _extract_terms(texts, term_filter)
    is_known = np.isin(terms, vocabulary)
    return np.searchsorted(vocabulary, terms[is_known]), sizes_to_offsets(
        segment_sum(is_known, offsets)
    )


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier: P(clean) = exp(-(`base_weight` + sum of `weights` of the text's terms)). `terms` is sorted."""

    gram_costs: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    base_weight: float

    def score_texts(self, texts: pa.Array) -> pa.Array:
        term_indices, offsets = _lookup_known_terms(
            deobfuscate(texts, self.gram_costs), self.terms
        )
        return pa.array(
            -np.expm1(
                -self.base_weight
                - np.bincount(
                    _offsets_to_row_indices(offsets),
                    self.weights[term_indices],
                    len(texts),
                )
            )
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts get the lowest possible score."""
        return map_texts(self.score_texts, text, "double")


def fit_noisy_or(
    term_indices: np.ndarray,
    offsets: np.ndarray,
    clean_counts: np.ndarray,
    clean_examples: int,
) -> tuple[np.ndarray, float]:
    """Fit the maximum-likelihood weights and base weight by multiplicative updates on a convex loss.

    `term_indices` and `offsets` list the terms of the toxic examples. Clean examples only need per-term counts.
    """
    # Treat the base weight as an intercept: an extra term that is present in every example.
    row_indices = np.concatenate(
        [_offsets_to_row_indices(offsets), np.arange(len(offsets) - 1)]
    )
    term_indices = np.concatenate(
        [term_indices, np.full(len(offsets) - 1, len(clean_counts))]
    )
    clean_grad = np.append(clean_counts, clean_examples) + _CLEAN_PRIOR
    weights = np.full(len(clean_grad), 0.01)
    for _ in range(_NUM_ITERATIONS):
        weight_sums = np.clip(
            np.bincount(row_indices, weights[term_indices]), 1e-12, 50
        )
        row_grads = 1 / np.expm1(weight_sums)
        # How fast an example's gradient falls as its weights grow. Dividing the step by this prevents overshooting.
        elasticity = weight_sums * (1 + row_grads)
        toxic_grad, curvature = (
            np.bincount(term_indices, values[row_indices], len(weights))
            for values in (row_grads, row_grads * elasticity)
        )
        weights *= (toxic_grad / clean_grad) ** np.divide(
            toxic_grad, curvature, out=np.ones(len(toxic_grad)), where=toxic_grad > 0
        )
    return weights[:-1], float(weights[-1])


def _select_candidate_terms(examples: DataFrame, toxic_rate: float) -> pa.Table:
    """Return the terms that are significantly overrepresented in toxic examples, with their `clean` counts."""
    distinct_terms = map_texts(
        lambda texts: make_list_array(*_extract_terms(texts)),
        "restored",
        "array<bigint>",
    )
    log_likelihood_ratio = F.expr(
        f"""toxic * ln(toxic / (toxic + clean) / {toxic_rate}D)
        + if(clean = 0, 0, clean * ln(clean / (toxic + clean) / {1 - toxic_rate}D))"""
    )
    return (
        examples.select("label", distinct_terms.alias("terms"))
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            F.expr("count_if(label = 1) AS toxic"),
            F.expr("count_if(label = 0) AS clean"),
        )
        .filter(f"toxic >= {_MIN_SUPPORT} AND toxic > {toxic_rate}D * (toxic + clean)")
        .filter(log_likelihood_ratio >= _MIN_EVIDENCE)
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
        .sort_by("term")
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on at most `max_examples` labels (`doc_id`, `label`).

    Rows are deduplicated by id, keeping the minimum text. If there are no toxic examples, every text scores 0.
    See `sample_labels` for how irregular label rows are handled. Columns besides `doc_id` and `text` are ignored.
    """
    gram_costs = fit_character_model(docs)
    labeled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sample_labels(labels, max_examples)), "doc_id"
    )
    examples, metrics = materialize_measured(
        deduplicate_by_id(labeled_docs).select(
            "doc_id", "label", deobfuscate_column("text", gram_costs).alias("restored")
        ),
        count=F.count("*"),
        toxic=F.expr("count_if(label = 1)"),
    )
    candidates = _select_candidate_terms(
        examples, (metrics["toxic"] + 1) / (metrics["count"] + 2)
    )
    terms = candidates["term"].to_numpy()
    term_indices_col = map_texts(
        lambda texts: make_list_array(*_lookup_known_terms(texts, terms)),
        "restored",
        "array<bigint>",
    )
    toxic_examples = (
        examples.filter("label = 1")
        .select("doc_id", term_indices_col.alias("found"))
        .toArrow()
        .sort_by("doc_id")
    )
    term_indices = toxic_examples["found"].combine_chunks()
    weights, base_weight = fit_noisy_or(
        term_indices.flatten().to_numpy(),
        sizes_to_offsets(term_indices.value_lengths().to_numpy()),
        candidates["clean"].to_numpy(),
        metrics["count"] - metrics["toxic"],
    )
    is_active = weights > 1e-4
    return ToxicityModel(gram_costs, terms[is_active], weights[is_active], base_weight)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns. Each score depends only on the row's text."""
    return docs.filter(model.score() < threshold)
