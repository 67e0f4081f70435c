"""Lowercasing, tokenization and normalization of dish names."""

import sys
import unicodedata
from functools import cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LAST_CASED_PLANE_END = 0x20000


@cache
def _build_lowercase_table() -> tuple[str, str]:
    uppercase_chars = [
        char for char in map(chr, range(_LAST_CASED_PLANE_END)) if char.lower() != char
    ]
    return "".join(uppercase_chars), "".join(
        char.lower()[0] for char in uppercase_chars
    )


def lowercase(text: Column | str) -> Column:
    """Lowercase each character to a single code point, so that both 'İ' and 'I' map to 'i'.

    The built-in `lower` turns 'İ' into two code points, which would break keyword matches.
    """
    return F.translate(text, *_build_lowercase_table())


def words(text: Column | str) -> Column:
    """Tokenize a text into distinct lowercase words, defined as maximal runs of letters and combining marks."""
    return F.array_distinct(
        F.regexp_extract_all(lowercase(text), F.lit(r"[\p{L}\p{M}]+"), 0)
    )


def _normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name)
    unaccented = "".join(
        char
        for char in decomposed
        if char.isascii() or unicodedata.category(char)[0] != "M"
    )
    return " ".join(unaccented.lower().replace("ı", "i").split())


def _normalize_name_batch(names: pa.Array) -> pa.Array:
    return pa.array(
        [name and _normalize_name(name) for name in names.to_pylist()], pa.string()
    )


def fold_spelling(name: Column | str) -> Column:
    """Normalize a name's case, accents, Unicode form and whitespace.

    Spark has no Unicode normalization, so this is a Python UDF: deduplicate names before applying it. It is
    marked non-deterministic only to keep the optimizer from re-evaluating it for each filter.
    """
    return F.arrow_udf(_normalize_name_batch, "string").asNondeterministic()(name)
