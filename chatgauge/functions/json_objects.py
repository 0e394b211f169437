"""Strict parsing of JSON objects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    when,
    xxhash64,
)

from chatgauge.functions.common import ColumnOrName, bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}

# Matches a field whose value is, or may contain, a number that the parser would reformat.
_REFORMATTED_VALUE_PATTERN = r'"\s*+:\s*+(?:-0|-?\d++[.eE]|[\[{])'
# Groups: the text from the previous match to the next number outside a string, and that number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON into a struct with ``schema`` (DDL). Returns null unless the text is exactly one valid object.

    A field with a type mismatch is null, except that string fields accept any value as JSON. Declare mixed-type
    arrays as ``array<string>`` and parse their elements individually.

    ``from_json`` alone returns partial results for a truncated object and ignores trailing content. To detect both,
    the text is wrapped in an array between two sentinels containing its hash. Either error changes that array, and
    the input cannot forge a sentinel because it would have to contain its own hash.
    """

    def parse(document: Column) -> Column:
        digest = xxhash64(document)
        sentinel = concat(lit('{"_seal":'), digest.cast("string"), lit("}"))
        elements = concat(sentinel, lit(","), document, lit(","), sentinel)
        envelope = concat(lit('{"documents":['), elements, lit('],"closed":true}'))
        parsed = from_json(
            envelope,
            f"documents array<struct<{schema}, _seal bigint>>, problem string",
            _STRICT_JSON_OPTIONS,
        )
        # This second parse runs only for corrupt records, to distinguish syntax errors from type mismatches.
        is_valid_json = from_json(envelope, "closed boolean", _STRICT_JSON_OPTIONS)[
            "closed"
        ]

        def extract_payload(result: Column) -> Column:
            first, payload, last = (
                get(result["documents"], index) for index in range(3)
            )
            sentinels_match = (
                (size(result["documents"]) == 3)
                & (first["_seal"] == digest)
                & (last["_seal"] == first["_seal"])
            )
            return when(
                sentinels_match & (isnull(result["problem"]) | is_valid_json),
                payload.dropFields("_seal"),
            )

        return bind_once(parsed, extract_payload)

    return bind_once(text, parse)


def parse_string_fields(text: ColumnOrName, field_names: Sequence[str]) -> Column:
    """Parse string fields with :func:`parse_object`, preserving the original formatting of numbers.

    The parser converts decimals to doubles, so the ids ``1.5`` and ``1.50`` would collide. In the rare documents
    with such values, every number is wrapped in a marker-delimited string before parsing and unwrapped afterwards.
    """
    schema = ", ".join(f"{name} string" for name in field_names)

    def parse(document: Column) -> Column:
        marker = concat(lit("#"), F.hex(xxhash64(document)), lit("#"))
        wrapped = regexp_replace(
            document,
            _NEXT_NUMBER_PATTERN,
            concat(lit('$1"'), marker, lit("$2"), marker, lit('"')),
        )
        wrapper_pattern = concat(lit('"?'), marker, lit("([^#]*)"), marker, lit('"?'))

        def unwrap(parsed: Column) -> Column:
            values = (
                regexp_replace(parsed[name], wrapper_pattern, "$1").alias(name)
                for name in field_names
            )
            return when(parsed.isNotNull(), struct(*values))

        lossless_result = bind_once(parse_object(wrapped, schema), unwrap)
        return when(
            document.rlike(_REFORMATTED_VALUE_PATTERN), lossless_result
        ).otherwise(parse_object(document, schema))

    return bind_once(text, parse)
