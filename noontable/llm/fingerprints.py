"""Merkle tree fingerprints of texts: compare root hashes to test equality, and subtrees to locate edits.

The levels are sections, paragraphs and sentences; sentences localize edits within long paragraphs. Each node
includes its trailing whitespace, so every level covers the text exactly. A paragraph is one line. Sections use
content-defined chunking: one starts at each Markdown heading, and one ends after about one in eight paragraphs,
selected by hash. This splits plain prose into sections too, and an edit never shifts later section boundaries.
Trees contain no text, so stored trees can be compared after the source texts are deleted.
"""

import re
from bisect import bisect_left
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noontable.llm.arrays import map_texts
from noontable.operators.skew import first_per_key

TREE_LEVELS = ("sections", "paragraphs", "sentences")
PARAGRAPHS_PER_SECTION = 8
DIGEST_BYTES = 16

# A level stores its concatenated node digests and the code point offsets of each node's start and the last node's end.
_LEVEL_TYPE = "struct<digests: binary, bounds: array<int>>"
TREE_TYPE = f"struct<root: string, {', '.join(f'{level}: {_LEVEL_TYPE}' for level in TREE_LEVELS)}>"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
COMPARISON_TYPE = f"struct<equal: boolean, likeness: double, removed: {_SPANS_TYPE}, added: {_SPANS_TYPE}>"

_LEVEL_ARROW_TYPE = pa.struct({"digests": pa.binary(), "bounds": pa.list_(pa.int32())})
_TREE_ARROW_TYPE = pa.struct(
    {"root": pa.string(), **dict.fromkeys(TREE_LEVELS, _LEVEL_ARROW_TYPE)}
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_COMPARISON_ARROW_TYPE = pa.struct(
    {
        "equal": pa.bool_(),
        "likeness": pa.float64(),
        "removed": _SPANS_ARROW_TYPE,
        "added": _SPANS_ARROW_TYPE,
    }
)

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE_PATTERN = re.compile(r"(?:[^.!?]++|[.!?]++(?!\s))++[.!?]*\s*|[.!?]+\s+")
_HEADING_PATTERN = re.compile(r"#{1,6} ")
# Domain separation: each level has its own hash prefix, so leaf text cannot be mistaken for an internal node.
_AS_ROOT = b"\0"
_AS_SECTION = b"\1"
_AS_PARAGRAPH = b"\2"
_AS_SENTENCE = b"\3"
_ROW_BATCH_SIZE = 256

# (digest, start, end), with offsets in code points.
_Node = tuple[bytes, int, int]


def _build_parent_node(prefix: bytes, children: list[_Node]) -> _Node:
    digest = sha256(prefix + b"".join([child[0] for child in children])).digest()
    return digest[:DIGEST_BYTES], children[0][1], children[-1][2]


def _serialize_level(nodes: list[_Node]) -> tuple[bytes, list[int]]:
    return b"".join([node[0] for node in nodes]), [0, *[node[2] for node in nodes]]


def _build_tree(text: str) -> tuple:
    sections, paragraphs, sentences = [], [], []
    end = section_start = 0
    for paragraph in _PARAGRAPH_PATTERN.findall(text):
        if paragraphs and (
            paragraphs[-1][0][0] % PARAGRAPHS_PER_SECTION == 0
            or _HEADING_PATTERN.match(paragraph)
        ):
            sections.append(_build_parent_node(_AS_SECTION, paragraphs[section_start:]))
            section_start = len(paragraphs)
        paragraph_start = len(sentences)
        for sentence in _SENTENCE_PATTERN.findall(paragraph):
            start, end = end, end + len(sentence)
            sentences.append(
                (
                    sha256(_AS_SENTENCE + sentence.encode()).digest()[:DIGEST_BYTES],
                    start,
                    end,
                )
            )
        paragraphs.append(
            _build_parent_node(_AS_PARAGRAPH, sentences[paragraph_start:])
        )
    if paragraphs:
        sections.append(_build_parent_node(_AS_SECTION, paragraphs[section_start:]))
    levels = [_serialize_level(nodes) for nodes in (sections, paragraphs, sentences)]
    return sha256(_AS_ROOT + levels[0][0]).hexdigest(), *levels


def build_merkle_tree(text: Column | str) -> Column:
    """Build the Merkle tree of a full text of any length. Null is treated as empty text, whose tree has only a root."""
    return map_texts(
        lambda texts: pa.array(
            [_build_tree(value) for value in texts.to_pylist()], _TREE_ARROW_TYPE
        ),
        text,
        TREE_TYPE,
    )


def _get_nodes_in_spans(level: dict, spans: list[tuple[int, int]]) -> list[_Node]:
    digests = level["digests"]
    bounds = level["bounds"]
    return [
        (digests[i * DIGEST_BYTES : (i + 1) * DIGEST_BYTES], bounds[i], bounds[i + 1])
        for start, end in spans
        for i in range(bisect_left(bounds, start), bisect_left(bounds, end))
    ]


def _find_unmatched_spans(
    nodes: list[_Node], other_nodes: list[_Node]
) -> list[tuple[int, int]]:
    remaining_counts = Counter([digest for digest, _, _ in other_nodes])
    spans = []
    for digest, start, end in nodes:
        if remaining_counts.get(digest):
            remaining_counts[digest] -= 1
        else:
            spans.append(
                (spans.pop()[0] if spans and spans[-1][1] == start else start, end)
            )
    return spans


def _diff_tree_pair(old: dict | None, new: dict | None) -> tuple | None:
    if old is None or new is None:
        return None
    if old["root"] == new["root"]:
        return True, 1.0, [], []
    lengths = [tree["sections"]["bounds"][-1] for tree in (old, new)]
    removed, added = ([(0, length)] for length in lengths)
    for level in TREE_LEVELS:
        old_nodes = _get_nodes_in_spans(old[level], removed)
        new_nodes = _get_nodes_in_spans(new[level], added)
        removed, added = _find_unmatched_spans(
            old_nodes, new_nodes
        ), _find_unmatched_spans(new_nodes, old_nodes)
    return (
        False,
        1 - sum(end - start for start, end in removed + added) / sum(lengths),
        removed,
        added,
    )


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Diff two Merkle trees, descending only into subtrees that differ. Returns null if either tree is null.

    `removed` and `added` are the code point spans of sentences found only in the old or only in the new text.
    `likeness` is the fraction of both texts outside those spans. Moved content does not count as an edit,
    so a reordered text has a `likeness` of 1 even though `equal` is false.
    """

    def compare(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        batch_slices = (
            slice(start, start + _ROW_BATCH_SIZE)
            for start in range(0, len(old_trees), _ROW_BATCH_SIZE)
        )
        pairs = (
            pair
            for rows in batch_slices
            for pair in zip(old_trees[rows].to_pylist(), new_trees[rows].to_pylist())
        )
        return pa.array(
            [_diff_tree_pair(*pair) for pair in pairs], _COMPARISON_ARROW_TYPE
        )

    return F.arrow_udf(compare, COMPARISON_TYPE).asNondeterministic()(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `tree` for every row, including null and duplicate IDs. Other columns are ignored."""
    return docs.select("doc_id", build_merkle_tree("text").alias("tree"))


def find_changed_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two outputs of `fingerprint_documents`. Only trees are shuffled, never texts.

    Returns `doc_id`, `change` (added, removed or edited) and, for edits, `likeness` and the `removed` and
    `added` spans. Rows with a null ID cannot be matched and are dropped. Duplicate IDs are deduplicated by
    keeping the row with the lowest root hash.
    """

    def deduplicate_trees(trees: DataFrame, output_col: str) -> DataFrame:
        trees_with_id = trees.select("doc_id", "tree").filter("doc_id IS NOT NULL")
        return first_per_key(trees_with_id, ["doc_id"], "tree.root").withColumnRenamed(
            "tree", output_col
        )

    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'edited' END"
    )
    return (
        deduplicate_trees(old, "old")
        .join(deduplicate_trees(new, "new"), "doc_id", "full")
        .filter("old.root IS DISTINCT FROM new.root")
        .select(
            "doc_id",
            change_type.alias("change"),
            compare_trees("old", "new").alias("edit"),
        )
        .select("doc_id", "change", "edit.likeness", "edit.removed", "edit.added")
    )
