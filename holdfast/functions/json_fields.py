"""Strictly typed field accessors for JSON objects stored in a VARIANT column.

`from_json` cannot distinguish a missing field from an explicit null, and coerces any value to a
string when the schema asks for one. A variant preserves both distinctions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    from_json,
    is_variant_null,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    schema_of_variant,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from holdfast.functions.numbers import finite_or_null
from holdfast.schemas import BOOLEAN, DATE, DOUBLE, STRING, TIMESTAMP, Field

# Accepted formats: yyyy-MM-dd and yyyy-MM-dd HH:mm:ss. Year 0000 is rejected.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_PATTERNS_BY_TYPE = {
    DATE: rf"\A{_DATE_PATTERN}\z",
    TIMESTAMP: rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z",
}

# The variant parser rejects JSON nested deeper than this. In `from_json` the limit is configurable.
_MAX_NESTING_DEPTH = 1000
_STRICT_JSON_OPTIONS = {
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_TOKEN_PATTERN = r""""(?:[^"\\]++|\\.)*+"|[\[\]{}]|[^"\[\]{}]++"""


def parse_json(text: Column, levels: int) -> Column:
    """Parse a JSON array string into a variant, returning null if it is invalid.

    If it exceeds the parser's depth limit, arrays and objects deeper than `levels` are emptied.
    Only rejected input with enough opening brackets to exceed that limit is reparsed.
    """
    wrapped = concat(lit('{"skipped":'), text, lit(',"reached":true}'))
    is_valid = from_json(wrapped, "reached boolean", _STRICT_JSON_OPTIONS)["reached"]
    without_openers = replace(replace(text, lit("[")), lit("{"))
    may_exceed_depth = (
        octet_length(text) - octet_length(without_openers) > _MAX_NESTING_DEPTH
    )
    truncated = when(may_exceed_depth & is_valid, _truncate_nesting(text, levels))
    return coalesce(try_parse_json(text), try_parse_json(truncated))


def _truncate_nesting(text: Column, levels: int) -> Column:
    def make_state(depth: Column, output: Column) -> Column:
        return struct(depth.alias("depth"), output.alias("kept"))

    def consume_token(acc: Column, token: Column) -> Column:
        depth, output = acc["depth"], acc["kept"]
        new_depth = (
            depth + token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")
        )
        keep_token = least(depth, new_depth) <= levels
        return make_state(
            new_depth, when(keep_token, concat(output, token)).otherwise(output)
        )

    tokens = regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)
    return aggregate(tokens, make_state(lit(0), lit("")), consume_token)["kept"]


def _get_field(document: str, name: str, sql_type: str) -> Column:
    return try_variant_get(document, f"$.{name}", sql_type)


def _json_type(document: str, name: str) -> Column:
    return schema_of_variant(_get_field(document, name, "variant"))


def is_omitted(document: str, name: str) -> Column:
    """Check whether the field is missing from the object. An explicit null counts as present."""
    return _get_field(document, name, "variant").isNull()


def has_value(document: str, name: str) -> Column:
    """Check whether the field is present and non-null, regardless of its type."""
    return ~is_omitted(document, name) & ~is_variant_null(
        _get_field(document, name, "variant")
    )


def json_string(document: str, name: str) -> Column:
    """Return the field if it is a JSON string, else null."""
    return when(
        _json_type(document, name) == "STRING", _get_field(document, name, "string")
    )


def json_number(document: str, name: str, sql_type: str = "double") -> Column:
    """Return the field if it is a number that fits `sql_type`, else null. Integers truncate."""
    is_number = _json_type(document, name).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, _get_field(document, name, sql_type))


def json_value(document: str, field: Field) -> Column:
    """Return the field as its declared type, or null if the value does not match that type."""
    if field.type == STRING:
        return json_string(document, field.name)
    if field.type == BOOLEAN:
        is_boolean = _json_type(document, field.name) == "BOOLEAN"
        return when(is_boolean, _get_field(document, field.name, "boolean"))
    if field.type in _PATTERNS_BY_TYPE:
        text = _get_field(document, field.name, "string")
        return when(
            text.rlike(_PATTERNS_BY_TYPE[field.type]), text.try_cast(field.type)
        )
    if field.type == DOUBLE:
        return finite_or_null(json_number(document, field.name))
    return json_number(document, field.name, field.type.simpleString())
