"""Parsing and typing of electricity feed payloads (one JSON object per line).

`from_json` decides whether a line is one JSON object; every declared key is
first read as text.  Spark's JSON reader
rewrites number literals (1054.250 becomes 1054.25), so where the literal
as written matters the number is taken from the raw text instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.contracts import OBSERVATION_COLUMNS, OBSERVATION_TEXT_COLUMNS, TEXT_LIMIT
from wattlake.functions.codes import decimal_double, four_digit_year, whole_number_int

# Follows the payload in the array it is parsed in; nothing else may stand between the two.
_MARKER = "_end_of_line"
_PARSE_SCHEMA = T.ArrayType(
    T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS] + [T.StructField(_MARKER, T.StringType())])
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fields whose typing can fail, in the order their failure is reported.
CHECKED_FIELDS = ["ref_area", "time_period", "value", "unit_mult", "conversion_factor"]


def parse_payload(data: Column | str) -> Column:
    """Struct of the ten declared keys as text; null unless the line is exactly one JSON object.

    A JSON parser stops after the first value and ignores the rest of a line.  So the line is parsed
    as the first of two array elements, the second being a marker: text before, between or
    after them breaks the array or moves the marker.
    """
    col = F.col(data) if isinstance(data, str) else data
    pair = F.from_json(F.concat(F.lit("["), col, F.lit(f',{{"{_MARKER}":"1"}}]')), _PARSE_SCHEMA, _STRICT)
    text = F.trim(col, F.lit(" \t\r\n"))
    whole = lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))[_MARKER] == "1") & text.startswith("{") & text.endswith("}")
    return F.get(F.transform(F.array(pair), lambda x: F.when(whole(x), F.get(x, F.lit(0)))), F.lit(0))


def is_json_object(data: Column | str, parsed: Column) -> Column:
    """True when the line is exactly one JSON object (no other text)."""
    return parsed.isNotNull()


_ESCAPED_MARK = r'\\[\\"]'
_STRING_OR_NUMBER = r'"([^"]*+)"|(-?[0-9][0-9.eE+\-]*+)'
_NUMBER = r"^-?[0-9][0-9.eE+\-]*$"
# Numbers that a JSON parser may write otherwise: trailing zeros, exponents, minus zero, many digits, small fractions.
# Only numbers after a colon are values of a key; starting there, the search passes over all other text quickly.
_REWRITTEN = r":[ \t\r\n]*+(?:-0|-?+(?:[0-9.]{9}|0\.00|[0-9]++\.[0-9]++(?<=[0-9]0)|[0-9]++(?:\.[0-9]++)?+[eE]))"
_TEXTS = T.StructType([T.StructField(c, T.StringType()) for c in OBSERVATION_COLUMNS])


def number_literals(data: Column | str) -> Column:
    """Struct of the declared keys in which numbers stand exactly as written (1054.250).

    Numbers are put in quotes before parsing, wherever they stand.  To tell them from digits inside a string, escaped
    quotes and backslashes are blanked first, so only the numbers of this struct are of use.  Null if parsing the line as it is
    keeps all its numbers.
    """
    col = F.col(data) if isinstance(data, str) else data
    plain = F.regexp_replace(col, _ESCAPED_MARK, "__")
    return F.when(col.rlike(_REWRITTEN), F.from_json(F.regexp_replace(plain, _STRING_OR_NUMBER, '"$1$2"'), _TEXTS))


def payload_text(parsed: Column, literals: Column, key: str) -> Column:
    """Text of `key`: a string's characters unchanged, a number's literal as written."""
    return F.when(parsed[key].isNotNull() & literals[key].rlike(_NUMBER), literals[key]).otherwise(parsed[key])


def typed_fields(text: dict[str, Column]) -> dict[str, Column]:
    """Typed value of each declared key from its text (null when it does not type)."""
    return {
        "freq": text["freq"],
        "ref_area": whole_number_int(text["ref_area"]),
        "commodity": text["commodity"],
        "transaction": text["transaction"],
        "unit_measure": text["unit_measure"],
        "time_period": four_digit_year(text["time_period"]),
        "value": decimal_double(text["value"]),
        "unit_mult": whole_number_int(text["unit_mult"], trim=False),
        "obs_status": text["obs_status"],
        "conversion_factor": decimal_double(text["conversion_factor"]),
    }


def rejection_reason(ok: Column, text: dict[str, Column], typed: dict[str, Column]) -> Column:
    """'malformed', the first field that does not type, 'too_long', or null when accepted."""
    reason = F.when(~ok, F.lit("malformed"))
    for field in CHECKED_FIELDS:
        reason = reason.when(text[field].isNotNull() & typed[field].isNull(), F.lit(field))
    too_long = F.lit(False)
    for field in OBSERVATION_TEXT_COLUMNS:
        too_long = too_long | F.coalesce(F.char_length(text[field]) > TEXT_LIMIT, F.lit(False))
    return reason.when(too_long, F.lit("too_long"))
