"""Detect word overlap between documents and benchmark items using winnowing.

See Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
A 13-word window contains seven 7-grams, and its fingerprint is the minimum of their hashes. Identical windows
have the same fingerprint regardless of position, so no shared span of at least the window size is missed.

1. The benchmark's fingerprints are added to a Bloom filter of bounded size.
2. Documents are winnowed map-side. Each fingerprint that passes the filter is expanded to cover all the
   windows that selected it, and only the text of these candidate spans leaves the task.
3. Candidate spans are deduplicated and joined to the benchmark on fingerprint and words, which removes false
   positives. A passage quoted by a million documents is therefore matched only once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.llm.arrays import (
    CHUNK_BYTES,
    make_list_array,
    map_texts,
    make_struct_array,
)
from noontable.llm.documents import row_key, exclude_keys
from noontable.llm.words import NON_ALPHANUMERIC_CHARS, TokenizedTexts
from noontable.operators.skew import lookup_join, spread
from noontable.sources.scratch import materialize, materialize_measured

WINDOW_WORDS = 13
CONTAMINATION_THRESHOLD_PERCENT = 5
# The Bloom filter has one 64-bit cell per benchmark window, up to 32 MB. Overfilling it only adds candidate spans.
MAX_FILTER_CELLS = 2**22


def fingerprint_windows(
    words: TokenizedTexts, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and fingerprint of every window of `window_size` words within a single text."""
    starts, _ = words.gram_starts(window_size)
    ngram_size = window_size // 2 + 1
    ngram_hashes = words.gram_hashes(ngram_size)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, window_size - ngram_size + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    return starts, min_hashes[starts].view(np.int64)


def _extract_windows(text: str, sizes: list[int], longest_only: bool = False) -> Column:
    """Extract each text's windows for the ascending `sizes`, or only the longest size that fits if `longest_only`."""

    def extract_chunk_windows(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, NON_ALPHANUMERIC_CHARS)
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        window_data = [np.zeros((3, 0), np.int64)]
        for size in sizes:
            starts, fingerprints = fingerprint_windows(words, size)
            keep_mask = (words.counts[text_indices[starts]] == size) | (
                size == sizes[-1] or not longest_only
            )
            window_data.append(
                np.stack([starts, starts + size, fingerprints])[:, keep_mask]
            )
        window_data = np.concatenate(window_data, axis=1)
        starts, ends, fingerprints = window_data[
            :, np.argsort(window_data[0], kind="stable")
        ]
        text_starts = words.offsets[text_indices[starts]]
        phrases = words.phrases(starts, ends)
        windows = make_struct_array(
            start=starts - text_starts,
            end=ends - text_starts,
            fingerprint=fingerprints,
            words=phrases,
        )
        return make_list_array(windows, np.searchsorted(starts, words.offsets))

    window_type = (
        "array<struct<start: bigint, end: bigint, fingerprint: bigint, words: string>>"
    )
    # Use smaller chunks because the window strings are many times larger than the input text.
    return map_texts(extract_chunk_windows, text, window_type, CHUNK_BYTES // 16)


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Set two bits of one cell per fingerprint, chosen by its low bits since a min-hash's high bits skew to zero."""
    cells = np.zeros(min(2 ** max(count.bit_length(), 16), MAX_FILTER_CELLS), np.int64)
    nonzero_cells = (
        windows.groupBy(
            F.expr(f"shiftright(fingerprint, 12) & {len(cells) - 1} AS cell")
        )
        .agg(
            F.expr(
                "bit_or(shiftleft(1L, int(fingerprint & 63)) | shiftleft(1L, int(fingerprint >> 6 & 63))) AS bits"
            )
        )
        .toArrow()
    )
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _bloom_might_contain(
    bloom_filter: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray:
    bits = 1 << (fingerprints & 63) | 1 << (fingerprints >> 6 & 63)
    return bloom_filter[fingerprints >> 12 & len(bloom_filter) - 1] & bits == bits


def _find_candidate_spans(
    texts: pa.Array, sizes: list[int], bloom_filter: np.ndarray
) -> pa.Array:
    """Return each text's word count and the disjoint spans covered by windows that pass the Bloom filter."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC_CHARS)
    intervals = [np.zeros((2, 0), np.int64)]
    for size in sizes:
        starts, fingerprints = fingerprint_windows(words, size)
        run_starts = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
        hits = starts[
            np.repeat(
                _bloom_might_contain(bloom_filter, fingerprints[run_starts]),
                np.diff(run_starts, append=len(starts)),
            )
        ]
        intervals.append(np.stack([hits, hits + size]))
    starts, ends = np.sort(np.concatenate(intervals, axis=1))
    # Merge overlapping intervals: with starts and ends both sorted, a span ends where the next start >= this end.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    text_starts = words.offsets[
        np.searchsorted(words.offsets, starts, side="right") - 1
    ]
    spans = make_struct_array(
        first_word=starts - text_starts, stretch=words.phrases(starts, ends)
    )
    return make_struct_array(
        n_words=words.counts,
        stretches=make_list_array(spans, np.searchsorted(starts, words.offsets)),
    )


def _merge_spans_sql(spans: str) -> str:
    """Return SQL that merges an array of spans into disjoint spans in ascending order."""
    starts = "filter(sorted.starts, (start, i) -> i = 0 OR start > sorted.ends[i - 1])"
    ends = "filter(sorted.ends, (end, i) -> (get(sorted.starts, i + 1) > end) IS NOT FALSE)"
    return f"""transform(
        array(struct(sort_array({spans}.start) AS starts, sort_array({spans}.end) AS ends)),
        sorted -> zip_with({starts}, {ends}, (start, end) -> named_struct('start', start, 'end', end)))[0]"""


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_size: int, threshold_percent: int
) -> DataFrame:
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    item_windows, metrics = materialize_measured(
        benchmark.select(
            "item_id",
            _extract_windows(
                "text", list(range(1, window_size + 1)), longest_only=True
            ).alias("windows"),
        )
        .selectExpr("item_id", "inline(windows)")
        .selectExpr("fingerprint", "words", "end - start AS size", "item_id")
        .distinct(),
        count=F.count("*"),
        sizes=F.sort_array(F.collect_set("size")),
    )
    sizes = list(metrics["sizes"])
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, metrics["count"])
    )
    scan_type = "struct<n_words: bigint, stretches: array<struct<first_word: bigint, stretch: string>>>"
    scan_col = map_texts(
        lambda texts: _find_candidate_spans(texts, sizes, bloom_filter.value),
        "text",
        scan_type,
    )
    scanned_docs = materialize(
        docs.select(row_key().alias("key"), scan_col.alias("scan")).select(
            "key", "scan.*"
        )
    )

    candidate_spans = scanned_docs.selectExpr("key", "inline(stretches)")
    span_matches = (
        spread(candidate_spans.select("stretch").distinct(), F.xxhash64("stretch"))
        .select(
            F.sha2("stretch", 256).alias("digest"),
            _extract_windows("stretch", sizes).alias("windows"),
        )
        .selectExpr("digest", "inline(windows)")
        .join(item_windows, ["fingerprint", "words"])
        .groupBy("digest")
        .agg(
            F.expr(_merge_spans_sql("collect_set(struct(start, end))")).alias("spans"),
            F.collect_set("item_id").alias("items"),
        )
    )
    shifted_spans = "transform(spans, span -> named_struct('start', first_word + span.start, 'end', first_word + span.end))"
    doc_matches = (
        lookup_join(
            candidate_spans.select(
                "key", "first_word", F.sha2("stretch", 256).alias("digest")
            ),
            span_matches,
            "digest",
        )
        .groupBy("key")
        .agg(
            F.expr(_merge_spans_sql(f"flatten(collect_set({shifted_spans}))")).alias(
                "spans"
            ),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(items)))) AS item_ids"
            ),
        )
    )
    return (
        lookup_join(scanned_docs.select("key", "n_words"), doc_matches, "key", "left")
        .selectExpr(
            "key",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "n_hit",
            F.expr(
                "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
            ),
        )
        .withColumn(
            "contaminated",
            F.expr(f"n_hit > 0 AND 100 * n_hit >= {threshold_percent} * n_words"),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Check the full text of each document for overlap with benchmark items (`item_id`, `text`).

    Texts are split into words on ASCII punctuation, control characters and spaces, with A-Z lowercased. A word
    is a hit if it is part of a match with `window_size` consecutive words of an item, or with an entire shorter item.
    Returns, for every row, `doc_id`, `n_words`, `n_hit`, the matched `spans` (zero-based word offsets, end exclusive),
    the sorted `item_ids`, and `contaminated`: whether at least one word and `threshold_percent` of all words are hits.

    A null or empty text has no words, in either input. An item with a null id still matches but is not listed.
    Duplicate items count once, duplicate documents each get a row, and other columns are ignored.
    """
    overlaps = _compute_overlaps(docs, benchmark, window_size, threshold_percent)
    return overlaps.select(
        "key.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, preserving all columns."""
    contaminated = _compute_overlaps(
        docs, benchmark, window_size, threshold_percent
    ).filter("contaminated")
    return exclude_keys(docs, row_key(), contaminated.select("key"))
