"""Strict parsing of JSON text.

Spark's JSON functions are lenient: they ignore text after the first value, and they coerce "1.5" and
true to numbers. Either case means the statistics feed has changed, so these expressions reject both.
Field names are matched exactly and case-sensitively, and a missing field is null.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from workgauge.functions.columns import bind, lookup, evaluate_once
from workgauge.functions.periods import TIMESTAMP_FORMAT

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_CORRUPT_RECORD_COLUMN = "_unreadable"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# JSON types keyed by the prefix of the SQL type that Spark reports for a variant.
_JSON_TYPES = {
    "STR": "string",
    "DEC": "number",
    "BIG": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def untyped_schema(field_names: Iterable[str]) -> str:
    """Build a struct schema of variant fields, which preserve the original JSON values."""
    return _struct_ddl(dict.fromkeys(field_names, "variant"))


def parse_object(json_col: str, schema: str) -> Column:
    """Parse a column containing exactly one JSON object with the given schema. Any other input returns null."""
    return evaluate_once(parse_object_inline(json_col, schema))


def parse_data_record(
    json_col: str, code_fields: Sequence[str], numeric_fields: Sequence[str]
) -> Column:
    """Parse a data record into a struct with `code_fields` as strings and `numeric_fields` as doubles.

    Like `parse_object`, but for high-volume records. A non-string code is returned as its JSON text, and a
    numeric field that is present but not a JSON number becomes NaN. Flat, correctly typed records take a
    path that is three times faster.
    """
    string_fields = dict.fromkeys(code_fields, "string")
    typed_schema = _struct_ddl(
        {
            **string_fields,
            **dict.fromkeys(numeric_fields, "double"),
            _CORRUPT_RECORD_COLUMN: "string",
        }
    )
    # If the only closing brace is the last character, nothing can follow the object.
    is_flat = (
        F.octet_length(F.substring_index(json_col, "}", 1))
        == F.octet_length(json_col) - 1
    )
    fast_path = bind(
        F.when(is_flat, F.from_json(json_col, typed_schema, _STRICT_JSON_OPTIONS)),
        lambda record: F.when(
            record[_CORRUPT_RECORD_COLUMN].isNull(),
            record.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )

    def cast_numeric_fields(record: Column) -> Column:
        numeric_cols = [
            F.when(
                ~is_missing(record[name]),
                F.coalesce(as_number(record[name]), F.lit(float("nan"))),
            ).alias(name)
            for name in dict.fromkeys(numeric_fields)
        ]
        return F.when(
            record.isNotNull(),
            F.struct(
                *[record[name].alias(name) for name in string_fields], *numeric_cols
            ),
        )

    fallback = bind(
        parse_object_inline(
            json_col,
            _struct_ddl({**string_fields, **dict.fromkeys(numeric_fields, "variant")}),
        ),
        cast_numeric_fields,
    )
    return evaluate_once(F.coalesce(fast_path, fallback))


def parse_object_with_array(
    json_col: str,
    array_field: str,
    item_fields: Sequence[str],
    other_fields: Sequence[str],
) -> Column:
    """Parse like `parse_object`, expecting `array_field` to be an array of objects with `item_fields`.

    That field is null if it is not an array, and an item is null if it is not an object. Only such malformed
    input takes the slower fallback path, which preserves every value as a variant.
    """
    array_type = f"array<{untyped_schema(item_fields)}>"
    other_types = dict.fromkeys(other_fields, "variant")
    fallback = bind(
        parse_object_inline(json_col, untyped_schema([array_field, *other_types])),
        lambda parsed: parsed.withField(
            array_field, parsed[array_field].try_cast(array_type)
        ),
    )
    return evaluate_once(
        F.coalesce(
            parse_object_inline(
                json_col, _struct_ddl({array_field: array_type, **other_types})
            ),
            fallback,
        )
    )


def parse_field_types(json_col: str) -> Column:
    """Parse like `parse_object`, returning each field's `name` and JSON `type` in order, including duplicate names."""
    # All values are parsed as text, so prefix strings with a marker to distinguish them from other types.
    prefixed_json = F.regexp_replace(json_col, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"s$1')
    type_by_first_char = {
        "s": "string",
        "{": "object",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }

    def describe_field(field: Column) -> Column:
        field_type = lookup(
            type_by_first_char, F.coalesce(field["value"], F.lit("null")).substr(1, 1)
        )
        return F.struct(
            F.substr(field["key"], F.lit(2)).alias("name"),
            F.coalesce(field_type, F.lit("number")).alias("type"),
        )

    return evaluate_once(
        F.transform(
            F.map_entries(parse_object_inline(prefixed_json, "map<string, string>")),
            describe_field,
        )
    )


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, array or object), or SQL null for an absent value."""
    return lookup(_JSON_TYPES, F.schema_of_variant(value).substr(1, 3))


def is_missing(value: Column) -> Column:
    """Return whether a value is absent or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def as_text(value: Column) -> Column:
    """Return the untrimmed value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including booleans and quoted numbers."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def to_json_with_array(
    struct_col: Column, array_field: str, json_items: Column | str
) -> Column:
    """Serialize a struct to JSON, appending `array_field` as an array of the already serialized `json_items`."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": TIMESTAMP_FORMAT,
        "ignoreNullFields": "false",
    }
    unclosed_json = F.regexp_replace(F.to_json(struct_col, options), r"\}\z", "")
    return F.concat(
        unclosed_json,
        F.lit(f',"{array_field}":['),
        F.array_join(json_items, ","),
        F.lit("]}"),
    )


def parse_object_inline(json_col: Column | str, schema: str) -> Column:
    """Parse like `parse_object`, for use inside a larger expression.

    The input is wrapped as the only item of the first of two arrays in a map. Input that closes its array adds a
    map key or hides the trailing sentinel key. The sentinel is random, so input cannot forge it or reopen the map.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":{{"":['), json_col, F.lit(f'],"{_SENTINEL}":[]}}}}')
        ),
        _struct_ddl(
            {
                _SENTINEL: f"map<string, array<{schema}>>",
                _CORRUPT_RECORD_COLUMN: "string",
            }
        ),
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_item(parsed: Column) -> Column:
        items = F.get(F.map_values(parsed[_SENTINEL]), 0)
        has_expected_keys = F.map_keys(parsed[_SENTINEL]) == F.lit(["", _SENTINEL])
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & has_expected_keys
            & (F.size(items) == 1),
            F.get(items, 0),
        )

    return bind(envelope, extract_single_item)


def _struct_ddl(fields: Mapping[str, str]) -> str:
    return (
        "struct<"
        + ", ".join(
            f"`{name.replace('`', '``')}`: {sql_type}"
            for name, sql_type in fields.items()
        )
        + ">"
    )
