"""Strict reading of JSON objects with built-in functions.

By itself ``from_json`` ignores whatever follows the first value, forgives syntax errors within a
field, and turns numbers into strings. Each would let a damaged record pass for a good one.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_json_object(text: str, paths: Iterable[str]) -> Column:
    """A struct with a variant at each dotted path; null unless ``text`` is one JSON object."""
    schema = _variant_schema(list(paths))
    return F.expr(
        f"if({_is_single_json_object(text)}, from_json({text}, '{schema}'), NULL)"
    )


def get_typed_field(json_object: str, path: str, sql_type: str) -> str:
    """The STRING or BOOLEAN at a dotted path of a `whole_object`; null for any other JSON type."""
    value = f"{json_object}.{path}"
    # As plain conditionals, a record's fields generate one method too long for the JVM to compile.
    matching = f"filter(array({value}), item -> schema_of_variant(item) = '{sql_type}')"
    return f"CAST(get({matching}, 0) AS {sql_type})"


def _is_single_json_object(text: str) -> str:
    """Read the text as the first item of an array whose second item is a checksum.

    The checksum arrives in that place only if the text is exactly one well-formed value. None of
    the text's fields are asked for, so the parser has no errors that it could forgive.
    """
    wrapped = f"""concat('[', {text}, ',{{"_checksum":', xxhash64({text}), '}}]')"""
    items = f"from_json({wrapped}, 'ARRAY<STRUCT<_checksum STRING>>', {_STRICT_JSON_OPTIONS})"
    intact = f"slice({items}._checksum, 2, 2) = array(string(xxhash64({text})))"
    return rf"{text} RLIKE '^\\s*[{{]' AND {intact}"


def _variant_schema(paths: list[str]) -> str:
    """Nested structs that end in variants, which keep the JSON type of their value."""
    if not any(paths):
        return "VARIANT"
    below = defaultdict(list)
    for path in paths:
        field, _, rest = path.partition(".")
        below[field].append(rest)
    fields = ", ".join(
        f"{field} {_variant_schema(rest)}" for field, rest in below.items()
    )
    return f"STRUCT<{fields}>"
