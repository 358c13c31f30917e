"""Strict parsing and null-preserving serialization of JSON message values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.columns import ColumnOrName
from tillroll.functions.money import is_finite
from tillroll.schemas import Schema, to_ddl

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ALLOW_NAN_OPTIONS = _STRICT_OPTIONS | {"allowNonNumericNumbers": "true"}

# Matches the unquoted infinity literals that the parser accepts in addition to NaN, Infinity and -Infinity.
_NONSTANDARD_INFINITY_PATTERN = (
    r'\A(?:[^"I+]++|"(?:[^"\\]++|\\.)*+"|I(?!NF)|\+(?!I))*+(?:INF|\+I)'
)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|"{_STRING_BODY_PATTERN}")*+)(-?\d[\d.eE+-]*+)'
_NUMBER_MARKER = "~number-as-written~"

# Matches the parser's output for a fraction, negative zero, overflow, object or array in a string field.
_NORMALIZED_NUMBER_PATTERN = r'\x00(?:[{\[]|"-?Infinity|-?\d++\.\d|0\x00)'


def serialize_json(schema: Schema) -> Column:
    """Serialize the columns of `schema` as a UTF-8 JSON object. Nulls are written; NaN and infinities become null."""
    fields = [
        F.when(is_finite(name), F.col(name)).alias(name) if dtype == "double" else name
        for name, dtype in schema.items()
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def parse_record(text: Column, schema: Schema) -> Column:
    """Parse `text` with `schema`, adding a `corrupt` field that is set on malformed JSON or a type mismatch."""
    return F.from_json(text, f"{to_ddl(schema)}, corrupt string", _STRICT_OPTIONS)


def validate_record(text: Column, parsed: Column, schema: Schema) -> Column:
    """Return the result of `parse_record` if `text` is exactly one JSON object matching `schema`; otherwise null.

    For duplicate keys the last value is used, even if an earlier one has the wrong type. This requires extra
    parsing, which only runs for messages that fail the first parse.
    """
    keys = F.json_object_keys(text)
    untyped = parse_record(text, dict.fromkeys(schema, "variant"))
    last_values = parse_record(F.to_json(untyped), schema)
    has_duplicate_keys = F.size(keys) > F.size(F.array_distinct(keys))
    record = F.when(_is_well_formed(parsed), parsed)
    record = record.when(
        has_duplicate_keys & _is_well_formed(untyped) & _is_well_formed(last_values),
        last_values,
    )
    return F.when(_has_no_trailing_content(text), record)


def preserve_number_literals(text: Column, record: Column, schema: Schema) -> Column:
    """Restore the original number literals in the string fields of a `validate_record` result.

    The parser normalizes 1.50 to 1.5. Only messages that may be affected are reparsed, with every number replaced
    by a marked string.
    """
    names = [name for name, dtype in schema.items() if dtype == "string"]
    needs_reparse = F.concat_ws(
        "\x00", F.lit(""), *(record[name] for name in names), F.lit("")
    ).rlike(_NORMALIZED_NUMBER_PATTERN)
    marked_text = F.regexp_replace(
        text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2~"'
    )

    def restore_literals(parsed: Column) -> Column:
        restored = {
            name: F.regexp_replace(parsed[name], f'"?{_NUMBER_MARKER}([^~]*)~"?', "$1")
            for name in names
        }
        return F.struct(
            *(
                restored.get(name, record[name]).alias(name)
                for name in (*schema, "corrupt")
            )
        )

    reparsed = F.transform(
        F.array(parse_record(marked_text, dict.fromkeys(schema, "string"))),
        restore_literals,
    )[0]
    return F.when(needs_reparse, reparsed).otherwise(record)


def parse_fields(text: Column) -> Column:
    """Like `parse_record`, but put the JSON text of each top-level field in the map `found`, keeping duplicate keys.

    Every string, including keys, is prefixed with `s`, so that a value's first character identifies its type.
    """
    wrapped = F.concat(
        F.lit('{"found":'),
        F.regexp_replace(text, f'"({_STRING_BODY_PATTERN})"', '"s$1"'),
        F.lit("}"),
    )
    return F.from_json(
        wrapped, "found map<string, string>, corrupt string", _ALLOW_NAN_OPTIONS
    )


def validate_fields(text: Column, parsed: Column) -> Column:
    """Return the `parse_fields` map if `text` is exactly one JSON object, allowing NaN and (-)Infinity as numbers."""
    has_invalid_infinity = (text.contains("INF") | text.contains("+I")) & text.rlike(
        _NONSTANDARD_INFINITY_PATTERN
    )
    return F.when(
        _is_well_formed(parsed)
        & _has_no_trailing_content(text)
        & ~has_invalid_infinity,
        parsed["found"],
    )


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type name of a value from `parse_fields`."""
    first_char = F.substring(value, 1, 1)
    type_expr = F.when(first_char.isNull(), "null")
    for prefixes, type_name in {
        "s": "string",
        "tf": "boolean",
        "{": "object",
        "[": "array",
    }.items():
        type_expr = type_expr.when(first_char.isin(*prefixes), type_name)
    return type_expr.otherwise("number")


def _is_well_formed(parsed: Column) -> Column:
    return parsed["corrupt"].isNull()


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the first JSON object, since `from_json` ignores trailing content.

    Nothing can follow if the only closing brace is the last byte. Any other text must parse as a single array element.
    """
    all_but_last = F.substring(text.cast("binary"), 1, F.octet_length(text) - 1).cast(
        "string"
    )
    is_flat = text.startswith("{") & text.endswith("}") & ~all_but_last.contains("}")
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(",{}]")), "array<struct<>>", _ALLOW_NAN_OPTIONS
    )
    return is_flat | (F.size(parsed_array) == 2)
