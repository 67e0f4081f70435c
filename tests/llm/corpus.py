"""Synthetic test documents and reference implementations of word splitting and tokenization."""

import re
import string
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from noontable.llm.documents import CORPUS_TABLES
from tests.building import load_rows

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"

_SYLLABLES = (
    "ba ren tol mi sha ver un dek lo pra sen ti gor wel ca nu fi ost ha jun".split()
)
_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(4, 14))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, generate_text(Random(0), 22_000)),
    (5, "The same short text."),
    (5, "The same short text."),
    (6, "The same short text."),
    (7, "One id, first text"),
    (7, "One id, second text"),
    (None, "A row without an id"),
    (-(2**62), "İstanbul ΟΔΟΣ é 漢字 👨‍🍳 \0 <|endoftext|>"),
    (2**62, "x" * 20_000),
]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


@cache
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def plain_ids(path: str, text: str | None) -> list[int]:
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write the corpus tables and return their directory. Omitted tables are empty and omitted columns are null."""
    arrow_types = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    for name, schema_ddl in CORPUS_TABLES.items():
        schema = pa.schema(
            (column, arrow_types[data_type])
            for column, data_type in map(str.split, schema_ddl.split(","))
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def copy_corpus_with_flipped_labels(
    data_dir: str, output_dir: Path, doc_ids: set[int]
) -> str:
    """Copy a corpus in reverse row order, dropping its metadata and flipping the labels of `doc_ids`."""
    docs = [
        {"doc_id": row["doc_id"], "text": row["text"]}
        for row in load_rows(data_dir, "documents")
    ]
    labels = [
        row
        | {
            name: row[name] ^ (row["doc_id"] in doc_ids)
            for name in ("quality", "toxic")
        }
        for row in load_rows(data_dir, "labels")
    ]
    return write_corpus(output_dir, documents=docs[::-1], labels=labels[::-1])
