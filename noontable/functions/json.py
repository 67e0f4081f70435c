"""Strict JSON parsing for stored text that may be truncated or not match the expected schema.

On its own `from_json` is too permissive here: it reads an object as a single-element array, ignores trailing
text, and returns partial results for a truncated document.
"""

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'error')"""


def parse_json_value_sql(json_expr: str, data_type: str) -> str:
    """Return SQL that parses `json_expr`, yielding null unless the whole input is valid JSON of `data_type`.

    The input is wrapped as the first of two members of an object. The second is a sentinel keyed by a hash of the
    input, so input that is truncated, has trailing text or closes the wrapper cannot produce exactly those two keys.
    """
    sentinel_key = f"string(xxhash64({json_expr}))"
    parsed = f"""from_json(concat('{{"members":{{"value":', {json_expr}, ',"', {sentinel_key}, '":null}}}}'),
                           'members map<string, {data_type}>, error string', {_STRICT_JSON_OPTIONS})"""
    is_valid = (
        f"doc.error IS NULL AND map_keys(doc.members) = array('value', {sentinel_key})"
    )
    return f"get(filter(array({parsed}), doc -> {is_valid}), 0).members['value']"


def mask_escapes_sql(json_expr: str) -> str:
    """Return SQL that masks escape sequences, preserving the JSON structure but leaving no quotes inside strings.

    Spark can read any JSON value as a string. After masking, that string has quotes only if it was an object or array.
    """
    return f"regexp_replace({json_expr}, concat(chr(92), chr(92), '.'), '_')"


def parse_json_array_sql(json_expr: str, fields: str) -> str:
    """Return SQL that parses `json_expr` into an array of structs, yielding null unless it is a JSON array.

    An element or field of the wrong type yields nulls without affecting the others. Only arrays with such
    mismatches incur the element-by-element fallback parse.
    """
    items, masked_items = (
        parse_json_value_sql(expr, "array<string>")
        for expr in (json_expr, mask_escapes_sql(json_expr))
    )
    parse_item = (
        f"""if(startswith(shape, '{{"'), from_json(item, 'struct<{fields}>'), NULL)"""
    )
    return f"""coalesce(
        {parse_json_value_sql(json_expr, f"array<struct<{fields}>>")},
        zip_with({items}, {masked_items}, (item, shape) -> {parse_item}))"""
