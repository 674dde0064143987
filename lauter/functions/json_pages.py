"""Strict JSON parsing of page bodies, entirely in the JVM.

A valid body is UTF-8 and consists of exactly one standard JSON array. Every function here returns
null for any other body. Spark's JSON functions are more lenient by default: they accept single
quotes and NaN, return partial results, and ignore trailing content after the first value.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lauter.functions import built_once

# A token assumed never to appear in source data.
_SENTINEL = "lauter_5c1e07b9a4d2"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_SENTINEL}_error",
}

# Spark reserializes parsed numbers, so 1.50 in a string field would become 1.5. Only pages that
# match this are affected: a fraction, an exponent, -0 or a nested value after a field name.
_LOSSY_NUMBER_PATTERN = r":\s*+(?:[\[{]|-?\d++[.eE]|-0)"

# Same as above, but excludes coordinates, which most callers read as numbers anyway.
_LOSSY_TEXT_NUMBER_PATTERN = r':(?:\s*+[\[{]|(?<!itude":)\s*+(?:-?\d++[.eE]|-0))'

# Group 1 is the text from the previous match to the next unquoted number; group 2 is that number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def _decode_utf8(body: str) -> Column:
    return F.try_validate_utf8(F.col(body).cast("string"))


def _parse_strict_array(text: Column, element_type: StructType | StringType) -> Column:
    """Parse `text` with a trailing sentinel, reached only if `text` is exactly one JSON value."""
    is_struct = isinstance(element_type, StructType)
    sentinel = (
        f'{{"{element_type.names[0]}":"{_SENTINEL}"}}'
        if is_struct
        else f'"{_SENTINEL}"'
    )
    envelope = F.concat(F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",[{sentinel}]]}}"))
    error_col = _STRICT_JSON_OPTIONS["columnNameOfCorruptRecord"]
    schema = (
        StructType()
        .add(_SENTINEL, ArrayType(ArrayType(element_type)))
        .add(error_col, StringType())
    )

    def unwrap(parsed: Column) -> Column:
        trailer = F.get(F.get(parsed[_SENTINEL], 1), 0)
        has_sentinel = (
            trailer[element_type.names[0]] if is_struct else trailer
        ) == _SENTINEL
        return F.when(
            has_sentinel & parsed[error_col].isNull(), F.get(parsed[_SENTINEL], 0)
        )

    return _evaluate_once(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap)


def _pad_strings(text: Column) -> Column:
    """Prefix every JSON string with a space so quoted values can be identified after parsing."""
    padded = F.replace(text, F.lit('"'), F.lit('" '))
    return F.replace(padded, F.lit('\\" '), F.lit('\\"'))


@built_once
def element_count(body: str) -> Column:
    """Count the top-level array elements."""
    text = _decode_utf8(body)
    # Parsing as structs is cheaper because it skips object contents, but it fails on non-objects.
    element_types = (StructType().add(_SENTINEL, StringType()), StringType())
    sizes = (
        F.array_size(_parse_strict_array(text, data_type))
        for data_type in element_types
    )
    return F.coalesce(*sizes).cast("long")


def _parse_elements(text: Column, record: StructType) -> Column:
    """Parse an array of objects in one pass, falling back to per-element parsing otherwise."""
    per_element = F.zip_with(
        _parse_strict_array(text, StringType()),
        _parse_strict_array(_pad_strings(text), StringType()),
        lambda element, padded: F.when(
            padded.startswith("{"), F.from_json(element, record)
        ),
    )
    return F.coalesce(_parse_strict_array(text, record), per_element)


@built_once
def parse_elements(
    body: str, record: StructType, spell_coordinates: bool = False
) -> Column:
    """Parse elements into structs with the string fields of `record`. Non-objects become null.

    Numbers keep their original formatting: if the parser could alter them, they are temporarily
    escaped as sentinel-prefixed strings. For speed, coordinates only preserve their numeric value
    unless `spell_coordinates` is set.
    """
    lossy_pattern = (
        _LOSSY_NUMBER_PATTERN if spell_coordinates else _LOSSY_TEXT_NUMBER_PATTERN
    )

    def unescape(element: Column) -> Column:
        pattern = f'^{_SENTINEL}(.*)|"{_SENTINEL}([^"]*)"'
        fields = (
            F.regexp_replace(element[n], pattern, "$1$2").alias(n) for n in record.names
        )
        return F.when(element.isNotNull(), F.struct(*fields))

    def parse(text: Column, is_lossy: Column) -> Column:
        escaped = F.regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
        parsed = _evaluate_once(
            F.when(is_lossy, escaped).otherwise(text),
            lambda json_text: _parse_elements(json_text, record),
        )
        return _evaluate_once(
            parsed,
            lambda rows: F.when(is_lossy, F.transform(rows, unescape)).otherwise(rows),
        )

    return _evaluate_once(
        _decode_utf8(body),
        lambda text: _evaluate_once(
            text.rlike(lossy_pattern), lambda is_lossy: parse(text, is_lossy)
        ),
    )


def page_objects(body: str) -> Column:
    """Return the object elements as padded JSON strings, as expected by `field_types`."""
    elements = _parse_strict_array(_pad_strings(_decode_utf8(body)), StringType())
    return F.filter(elements, lambda element: element.startswith("{"))


def field_types(page_object: str) -> Column:
    """Infer an object's top-level schema as the parallel arrays `names` and `types`.

    Types follow the JSON syntax, so a quoted number is a 'string'. Duplicate keys are preserved.
    """

    def infer_json_type(value: Column) -> Column:
        return (
            F.when(value.startswith(" "), "string")
            .when(value.isNull(), "null")
            .when(value.startswith("{"), "object")
            .when(value.startswith("["), "array")
            .when(value.isin("true", "false"), "boolean")
            .otherwise("number")
        )

    def infer_schema(fields: Column) -> Column:
        names = F.transform(F.map_keys(fields), lambda name: F.substr(name, F.lit(2)))
        types = F.transform(F.map_values(fields), infer_json_type)
        return F.struct(names.alias("names"), types.alias("types"))

    return _evaluate_once(F.from_json(page_object, "map<string, string>"), infer_schema)
