"""Parse and serialize the JSON string columns of the results and audit tables.

Stored JSON uses ``", "`` and ``": "`` as separators and is pure ASCII. ``to_json`` supports
neither, so jobs concatenate :func:`quote_json_string` values and then apply
:func:`escape_non_ascii`.

Spark does not eliminate common subexpressions across conditional branches. Expensive ones are
wrapped in a single-element array and passed through ``transform``, which evaluates them once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_ESCAPES = {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\f": r"\f", "\r": r"\r"}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NON_PRINTABLE_ASCII = "[^ -~]"
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_ARRAY = rf"\A\[{_PLAIN_STRING}(?:, ?{_PLAIN_STRING})*+\]\z"


def quote_json_string(text: Column) -> Column:
    """Wrap a string in double quotes, escaping embedded quotes and backslashes."""
    escaped = F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"')
    )
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def escape_non_ascii(json_text: Column) -> Column:
    """Escape all characters outside printable ASCII, as short escapes or lowercase ``\\uXXXX``."""

    def escape_segment(segment: Column) -> Column:
        code_units = F.lower(F.hex(F.encode(segment, "UTF-16BE")))
        unicode_escapes = F.regexp_replace(code_units, "....", r"\\u$0")
        return F.when(
            segment.rlike("^" + _NON_PRINTABLE_ASCII), unicode_escapes
        ).otherwise(segment)

    def escape(text: Column) -> Column:
        partly_escaped = text
        for character, short_escape in _SHORT_ESCAPES.items():
            partly_escaped = F.replace(
                partly_escaped, F.lit(character), F.lit(short_escape)
            )
        segments = F.regexp_extract_all(
            partly_escaped, F.lit(f"[ -~]+|{_NON_PRINTABLE_ASCII}+"), 0
        )
        escaped = F.array_join(F.transform(segments, escape_segment), "")
        return F.when(text.rlike(_NON_PRINTABLE_ASCII), escaped).otherwise(text)

    return F.transform(F.array(json_text), escape)[0]


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse text as exactly one JSON value of ``data_type``, returning null for anything else.

    ``from_json`` ignores trailing content after the first value, so the text is wrapped in a
    document whose final sentinel field is only reached if there is none. The text could close the
    wrapper's array and open another, so text containing ``]`` must also be valid as an object
    value, where there is no array to close.

    Non-string values read as strings are returned as compact JSON, with numbers normalized.
    """
    wrapped_in_array = F.concat(
        F.lit('{"values":['), text, F.lit('],"reached_end":true}')
    )
    parsed = F.from_json(
        wrapped_in_array,
        f"values array<{data_type}>, reached_end boolean, corrupt string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )
    wrapped_in_object = F.concat(F.lit('{"value":'), text, F.lit("}"))
    is_wrapper_intact = (
        ~text.contains("]") | F.json_object_keys(wrapped_in_object).isNotNull()
    )

    def unwrap_if_valid(record: Column) -> Column:
        is_valid = (
            record["reached_end"]
            & record["corrupt"].isNull()
            & (F.size(record["values"]) == 1)
        )
        return F.when(is_valid & is_wrapper_intact, record["values"][0])

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def parse_string_array(text: Column) -> Column:
    """Return the string elements of a JSON array in order, or an empty array for other input."""
    elements = F.when(text.contains('"'), parse_json_strict(text, "array<variant>"))
    strings = F.filter(
        elements, lambda element: F.schema_of_variant(element) == "STRING"
    )
    parsed = F.coalesce(strings.cast("array<string>"), F.array())
    # Fast path: most arrays hold plain names, where a regex is several times faster than parsing.
    extracted = F.regexp_extract_all(text, F.lit('"([^"]*+)"'), 1)
    return F.when(text.rlike(_PLAIN_ARRAY), extracted).otherwise(parsed)
