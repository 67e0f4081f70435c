"""Scan texts for license notices with an exact set-containment join, using only built-in Spark functions.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). The tokens of a text
block or template are its distinct word bigrams, sorted by ascending corpus frequency. If a block meets the
containment threshold for a template, their prefixes must share a token, so only the prefixes are joined
(prefix filtering). Length and positional filters prune more candidates, and the rest are verified exactly.

Lowercasing and tokenizing cost far more than the join, so a regex prefilter first drops the texts and
blocks that cannot match.
"""

import re
import string
from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from noontable.llm.documents import row_key
from noontable.llm.license_notices import LICENSE_PHRASES, LICENSE_TEMPLATES
from noontable.operators.skew import lookup_join
from noontable.sources.scratch import materialize, materialize_measured

CONTAINMENT_PERCENT = 85
BROADCAST_BYTES = 32 * 2**20
# Each token slows the regex prefilter. Above this limit, the prefilter is skipped and all blocks go to the join.
SEARCHED_TOKENS = 256

# List characters individually: Java regex classes use a lookup table for those, but test ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SEPARATOR_PATTERN = f"[{_SEPARATORS}]+"
# A block ends at a blank line or a line that ends a sentence, so line-wrapped notices are not split.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"


def load_default_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in notice templates as a DataFrame of `label` and `text`."""
    rows = (
        F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"))
        for label, text in LICENSE_TEMPLATES
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _lowercase_ascii(text: str) -> Column:
    return F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )


def _extract_words(lowercase_text: Column | str) -> Column:
    return F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0)


def _contains_any_phrase(text: str, phrases: Iterable[list[str]]) -> Column:
    """Check whether a text contains any phrase, ignoring ASCII case. A phrase's last word may match as a prefix."""
    patterns = sorted({_SEPARATOR_PATTERN.join(words) for words in phrases})
    # Group by first letter so the regex engine skips most patterns for any given word.
    alternatives = "|".join(
        f"{letter}(?:{'|'.join(pattern[1:] for pattern in group)})"
        for letter, group in groupby(patterns, key=lambda pattern: pattern[0])
    )
    return (
        F.concat(F.lit(" "), text).rlike(f"(?i)[{_SEPARATORS}](?:{alternatives})")
        if patterns
        else F.lit(False)
    )


def _tokens(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per word bigram in the `lowered` column."""
    return (
        rows.select(*keys, _extract_words("lowered").alias("words"))
        .selectExpr(*keys, "words", "slice(words, 2, size(words)) AS following")
        .selectExpr(*keys, "inline(arrays_zip(words, following)) AS (word, next_word)")
        .filter("next_word IS NOT NULL")
        .selectExpr(*keys, "concat(word, ' ', next_word) AS token")
    )


def _find_candidate_blocks(
    docs: DataFrame, template_sets: DataFrame, prefix_tokens: int
) -> DataFrame:
    """Return the `key`, `block` and `lowered` text of blocks that could meet the containment threshold.

    A matching block is missing at most `size(tokens) - needed` of a template's tokens, so it must contain a
    token from any larger subset. The prefilter uses the longest tokens, since they tend to be rare.
    `prefix_tokens` is the total size of these subsets across all templates.
    """
    may_match = F.lit(True)
    if prefix_tokens <= SEARCHED_TOKENS:
        longest_first = (
            "array_sort(sort_array(tokens), (a, b) -> length(b) - length(a))"
        )
        longest_tokens = template_sets.selectExpr(
            f"explode(slice({longest_first}, 1, size(tokens) - needed + 1)) AS token"
        )
        may_match = _contains_any_phrase(
            "text", (row.token.split(" ") for row in longest_tokens.collect())
        )
    return (
        docs.filter(may_match)
        .select(
            row_key().alias("key"), F.split("text", _BLOCK_END_PATTERN).alias("blocks")
        )
        .selectExpr("key", "posexplode_outer(blocks) AS (block, text)")
        .filter(may_match)
        .select("key", "block", _lowercase_ascii("text").alias("lowered"))
    )


def _join_blocks_to_templates(
    docs: DataFrame, templates: DataFrame, percent: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("The containment threshold must be from 1 to 100 percent")
    labeled_templates = templates.filter("label IS NOT NULL").select(
        "label",
        F.xxhash64("text").alias("template"),
        _lowercase_ascii("text").alias("lowered"),
    )
    template_sets, metrics = materialize_measured(
        _tokens(labeled_templates, "label", "template")
        .groupBy("label", "template")
        .agg(F.collect_set("token").alias("tokens"))
        .withColumn("needed", F.expr(f"int((size(tokens) * {percent} + 99) DIV 100)")),
        least_needed=F.coalesce(F.min("needed"), F.lit(1)),
        prefix_tokens=F.expr("coalesce(sum(size(tokens) - needed + 1), 0)"),
        # Estimate the size of the largest derived table, which repeats each template once per prefix token.
        bytes=F.expr(
            "sum((size(tokens) - needed + 1L) * (octet_length(array_join(tokens, '')) + 48 * size(tokens)))"
        ),
    )

    def broadcast_if_small(df: DataFrame) -> DataFrame:
        return (
            F.broadcast(df)
            if (metrics["bytes"] or 0) <= BROADCAST_BYTES
            else df.hint("rebalance")
        )

    # Tokens outside the template vocabulary cannot add to any overlap, so drop them in the scan stage.
    template_tokens = template_sets.selectExpr(
        "label", "template", "needed", "explode(tokens) AS token"
    )
    blocks = _find_candidate_blocks(docs, template_sets, metrics["prefix_tokens"])
    vocabulary = broadcast_if_small(template_tokens.select("token").distinct())
    block_tokens = materialize(
        _tokens(blocks, "key", "block").join(vocabulary, "token", "left_semi")
    )
    frequencies = broadcast_if_small(
        materialize(block_tokens.groupBy("token").agg(F.count("*").alias("frequency")))
    )

    def collect_tokens_by_frequency(
        tokens: DataFrame, output_col: str, *keys: str
    ) -> DataFrame:
        sorted_tokens = F.expr(
            "sort_array(collect_set(struct(coalesce(frequency, 0) AS frequency, token))).token"
        )
        return (
            tokens.join(frequencies, "token", "left")
            .groupBy(*keys)
            .agg(sorted_tokens.alias(output_col))
        )

    template_prefixes = collect_tokens_by_frequency(
        template_tokens, "wanted", "label", "template", "needed"
    ).selectExpr(
        "*",
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, token)",
    )
    block_prefixes = (
        collect_tokens_by_frequency(block_tokens, "held", "key", "block")
        .filter(F.size("held") >= metrics["least_needed"])
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, size(held) - {metrics['least_needed']} + 1)) AS (held_at, token)",
        )
    )
    length_filter = "size(held) >= needed"
    positional_filter = "size(held) - held_at >= needed"
    # The join emits a pair once per shared prefix token. Deduplicate by keeping only the first match.
    first_match_filter = (
        "NOT arrays_overlap(slice(held, 1, held_at), slice(wanted, 1, wanted_at))"
    )
    return (
        block_prefixes.join(broadcast_if_small(template_prefixes), "token")
        .filter(f"{length_filter} AND {positional_filter} AND {first_match_filter}")
        .withColumn("shared", F.size(F.array_intersect("held", "wanted")))
        .filter("shared >= needed")
        .selectExpr("key", "block", "label", "shared / size(wanted) AS containment")
    )


def find_matching_blocks(
    docs: DataFrame, templates: DataFrame, percent: int = CONTAINMENT_PERCENT
) -> DataFrame:
    """Match each text block to every template (`label`, `text`) for which its containment is at least `percent`.

    Containment is the fraction of the template's tokens found in the block. Returns `doc_id`, `block`
    (zero-based), `label` and `containment`. Duplicate documents and templates count once. Templates with a
    null label or fewer than two words never match.
    """
    return _join_blocks_to_templates(docs, templates, percent).select(
        "key.doc_id", "block", "label", "containment"
    )


def _find_phrase_positions(docs: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Return each row's `key`, `n_words` and `places`: the starting `word` index and `label` of each phrase match."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokenized_phrases = [
        (re.findall(_WORD_PATTERN, phrase.translate(lowercase_table)), label)
        for phrase, label in phrases.items()
    ]

    def find_matches(words: list[str], label: str) -> Column:
        def match_at(word: Column, index: Column) -> Column:
            is_phrase_start = (word == words[0]) & (
                F.slice("words", index + 1, len(words)) == F.lit(words)
            )
            return F.when(
                is_phrase_start,
                F.struct(
                    index.cast("bigint").alias("word"), F.lit(label).alias("label")
                ),
            )

        # Few texts contain a phrase, and a string search is far cheaper than iterating over the word array.
        may_match = F.col("lowered").contains(words[0]) & F.col("lowered").rlike(
            _SEPARATOR_PATTERN.join(words)
        )
        return F.when(
            may_match, F.array_compact(F.transform("words", match_at))
        ).otherwise(F.array())

    empty_matches = F.array().cast("array<struct<word: bigint, label: string>>")
    has_phrase = _contains_any_phrase(
        "text", (words for words, _ in tokenized_phrases if words)
    )
    return (
        docs.select(row_key().alias("key"), "text")
        .withColumn(
            "lowered", F.when(has_phrase, _lowercase_ascii("text")).otherwise("")
        )
        .withColumn("words", _extract_words("lowered"))
        .select(
            "key",
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN))
            .cast("bigint")
            .alias("n_words"),
            F.concat(
                empty_matches,
                *(
                    find_matches(words, label)
                    for words, label in tokenized_phrases
                    if words
                ),
            ).alias("places"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    percent: int = CONTAINMENT_PERCENT,
) -> DataFrame:
    """Label each document by scanning its full text for license names and notice templates.

    Words are split on ASCII punctuation, control characters and spaces, with A-Z lowercased. For every row,
    returns `doc_id`, `n_words`, `places` (`word`, `label`) for matches of `phrases`, `notices` (`block`, `label`,
    `containment`) as in `find_matching_blocks`, the sorted `labels` from both, and a `score`: 1 if a phrase
    matches, otherwise the highest containment, or 0 if nothing matches. Null or empty text has no words or
    labels. Rows with null or duplicate IDs each get their own result. Other columns are ignored.
    """
    templates = (
        load_default_templates(docs.sparkSession) if templates is None else templates
    )
    notices = (
        _join_blocks_to_templates(docs, templates, percent)
        .groupBy("key")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("block", "label", "containment"))
            ).alias("found")
        )
    )
    return (
        lookup_join(_find_phrase_positions(docs, phrases), notices, "key", "left")
        .selectExpr(
            "key.doc_id",
            "n_words",
            "sort_array(places) AS places",
            "coalesce(found, array()) AS notices",
        )
        .selectExpr(
            "*",
            "sort_array(array_union(places.label, notices.label)) AS labels",
            "if(size(places) > 0, 1D, coalesce(array_max(notices.containment), 0D)) AS score",
        )
    )
