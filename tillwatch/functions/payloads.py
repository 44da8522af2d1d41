"""Parse and serialise the JSON payload of an event message."""

from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    left,
    length,
    lit,
    map_entries,
    map_from_arrays,
    regexp_replace,
    struct,
    substr,
    substring,
    to_json,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

# Event fields and their JSON types, in the order the producer writes them.
EVENT_FIELDS = {
    "event_id": "string",
    "event_time": "string",
    "event_type": "string",
    "user_id": "string",
    "session_id": "string",
    "product_id": "string",
    "search_query": "string",
    "amount": "number",
    "country": "string",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Sentinel for values the parser injects into a payload. It is random so that producers cannot predict it.
_MARKER = token_hex(8)


def _parse_object(payload: Column | str, schema: StructType | MapType) -> Column:
    """Parse a payload containing exactly one JSON object, returning null for any other input.

    `from_json` ignores anything after the first value, so the payload is wrapped in an array and followed by
    a random sentinel. If there is trailing content, the sentinel is no longer the second element.
    """
    array_json = concat(lit("["), payload, lit(f',{{"event_id":"{_MARKER}"}}]'))
    items = from_json(array_json, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def extract_single_object(parsed: Column) -> Column:
        return when(get(parsed, 1)["event_id"] == _MARKER, get(parsed, 0))

    # Bind the array to a lambda argument so it is parsed only once, however often it is referenced.
    return get(transform(array(items), extract_single_object), 0)


def parse_event(payload: Column | str) -> Column:
    """Parse a payload into event fields for `json_text` and `json_number`, or null if it is not a JSON object.

    All fields are parsed as strings to avoid type mismatches. Spark would re-serialise numbers from doubles and could
    not distinguish 12.5 from "12.5", so each numeric literal is first wrapped verbatim as a sentinel-prefixed string
    in a single-element array.
    """
    next_number_pattern = (
        rf'\G((?:[^"0-9-]++|"{_STRING_TAIL_PATTERN})*+)({_NUMBER_PATTERN})'
    )
    wrapped = regexp_replace(payload, next_number_pattern, f'$1["{_MARKER}$2"]')
    return _parse_object(
        wrapped, StructType([StructField(name, StringType()) for name in EVENT_FIELDS])
    )


def json_text(value: Column) -> Column:
    """Return a `parse_event` field as a string. Strings and nulls are unchanged; other values become JSON text."""
    unwrapped = regexp_replace(value, rf'\["{_MARKER}([^"]*)"\]', "$1")
    return when(value.contains(_MARKER), unwrapped).otherwise(value)


def json_number(value: Column) -> Column:
    """Return a `parse_event` field as a double, or null if it is not a JSON number."""
    prefix = f'["{_MARKER}'
    numeric_literal = substring(
        value, len(prefix) + 1, length(value) - len(f'{prefix}"]')
    )
    return when(value.startswith(prefix), numeric_literal.try_cast("double"))


def infer_field_types(payload: Column | str) -> Column:
    """Return each top-level field's `name` and JSON type (`kind`), or null if the raw payload is not a JSON object.

    The types are string, number, boolean, null, object and array. Every string is first prefixed with `s` so that
    a value's first character identifies its type.
    """
    tagged = regexp_replace(payload, f'"({_STRING_TAIL_PATTERN})', '"s$1')
    types_by_prefix = {
        "s": "string",
        "t": "boolean",
        "f": "boolean",
        "{": "object",
        "[": "array",
    }
    type_lookup = map_from_arrays(
        lit(list(types_by_prefix)), lit(list(types_by_prefix.values()))
    )

    def describe_field(field: Column) -> Column:
        json_type = coalesce(
            try_element_at(type_lookup, left(field["value"], lit(1))), lit("number")
        )
        name = substr(field["key"], lit(2))
        return struct(
            name.alias("name"),
            when(field["value"].isNull(), "null").otherwise(json_type).alias("kind"),
        )

    return transform(
        map_entries(_parse_object(tagged, MapType(StringType(), StringType()))),
        describe_field,
    )


def serialise_event(formatted_time: Column) -> Column:
    """Serialise a cleaned event to JSON, keeping null fields and using `formatted_time` as its event_time."""
    fields = [
        formatted_time.alias(name) if name == "event_time" else col(name)
        for name in EVENT_FIELDS
    ]
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
