"""Strict decoding of base64 and JSON payloads. Malformed input yields null and never raises."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    try_to_binary,
    try_validate_utf8,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    # Long numbers are only copied or rejected, never converted, so no length limit is needed.
    "maxNumLen": str(2**31 - 1),
}

# Random keys that senders cannot guess. Results do not depend on their values.
_START_SENTINEL_KEY = secrets.token_hex(8)
_END_SENTINEL_KEY = secrets.token_hex(8)


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse ``expr`` instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression, which repeats
    an expensive parse for each reference. It cannot push the filter below a generator.
    """
    return explode(array(expr))


def decode_base64_text(data: Column | str) -> Column:
    """Decode base64 ``data`` to text; return null if it is invalid base64 or invalid UTF-8."""
    return try_validate_utf8(try_to_binary(data, lit("base64")).cast("string"))


def parse_json_object(text: Column | str, data_type: str) -> Column:
    """Parse exactly one JSON object as the struct or map ``data_type``; otherwise return null.

    ``from_json`` stops after the first value and ignores the rest, so it would accept trailing
    garbage or two concatenated objects. The text is therefore parsed as the first value of a
    wrapper with two secret sentinel keys. Input that adds to, closes or reopens the wrapper changes
    its keys and is rejected.
    """
    prefix = f'{{"found":{{"{_START_SENTINEL_KEY}":'
    suffix = f',"{_END_SENTINEL_KEY}":null}}}}'
    parsed_wrapper = from_json(
        concat(lit(prefix), text, lit(suffix)),
        f"found MAP<STRING, {data_type}>, corrupt STRING",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(wrapper: Column) -> Column:
        keys_match = map_keys(wrapper["found"]) == lit(
            [_START_SENTINEL_KEY, _END_SENTINEL_KEY]
        )
        return when(
            keys_match & wrapper["corrupt"].isNull(), map_values(wrapper["found"])[0]
        )

    return get(transform(array(parsed_wrapper), unwrap_if_valid), 0)


def parse_json_ints(text: Column, *fields: str) -> Column:
    """Parse ``fields`` into a struct; each is null unless it is a JSON integer that fits INT.

    Valid input is parsed once. Input that fails is reparsed to recover its valid fields.
    """

    def build_schema(data_type: str) -> str:
        return f"STRUCT<{', '.join(f'{name}: {data_type}' for name in fields)}>"

    def validate_ints(parsed: Column) -> Column:
        ints, strings = parsed["numbers"], parsed["texts"]
        return struct(
            *(
                when(ints[f] == strings[f].try_cast("int"), ints[f]).alias(f)
                for f in fields
            )
        )

    # The STRING parse validates the object for any value types; the INT parse tells 7 from "7".
    both_parses = struct(
        parse_json_object(text, build_schema("STRING")).alias("texts"),
        from_json(text, build_schema("INT"), _STRICT_JSON_OPTIONS).alias("numbers"),
    )
    recovered_fields = get(transform(array(both_parses), validate_ints), 0)
    return coalesce(parse_json_object(text, build_schema("INT")), recovered_fields)
