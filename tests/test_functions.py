"""Code-text parsing expressions against plain Python versions of the same rules."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from wattlake.functions import codes, payload
from wattlake.functions.codes import decimal_double, four_digit_year, whole_number_int


def whole_number(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", t):
        return None
    value = int(t.split(".")[0])
    return value if -(2**31) <= value < 2**31 else None


def year(text):
    return int(text) if text is not None and re.fullmatch(r"[0-9]{4}", text) else None


def decimal(text):
    if text is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return None
    return float(text)


CODE_TEXT = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,12}(\.0{0,3})? ?\Z"),
    st.from_regex(r"\A[0-9]{1,4}(\.[0-9]{1,3})?([eE][+-]?[0-9]{1,2})?\Z"),
    st.sampled_from(["004", "4", "4.0", " 4", "4.5", "N.5", "", "NA", "2011-12", "1e3", "-7", "+8", ".5", "5."]),
    st.text(alphabet="0123456789.-+eE ", max_size=8),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(CODE_TEXT, min_size=1, max_size=200))
def test_parsers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", whole_number_int("t").alias("w"), four_digit_year("t").alias("y"), decimal_double("t").alias("d")).collect()
    for r in rows:
        assert r.w == whole_number(r.t), r.t
        assert r.y == year(r.t), r.t
        expected = decimal(r.t)
        if expected is None or expected != expected:
            assert r.d is None or r.d != r.d, r.t
        else:
            assert r.d == expected, r.t


def test_only_one_json_object_is_a_payload(spark):
    # Lines made up for the test: what is expected of `value`, or None for a malformed line.
    lines = {
        '{"value": 1054.250}': "1054.250",
        '{"extra":{"value":5},"value":"12"}': "12",
        '{"freq":"a \\" b, {","value":7.50}': "7.50",
        '{"a":[[1]],"value":1054.250}': "1054.250",
        '{"a":{"b":{"value":1.10}},"value":-0.50}': "-0.50",
        '{"a\\u0062\\"":1,"value":1E+3}': "1E+3",
        '{"value":"5\\" 1.50"}': '5" 1.50',
        '{"freq":"c:\\\\","value":2.0}': "2.0",
        '\t {"value":"A"}\r\n': "A",
        '{"value":"x"}\x0b': None,
        '{"freq":"A"}{"x":1}': None,
        '{"freq":"A"} junk}': None,
        "{'freq':'A'}": None,
        '{"value": NaN}': None,
        '{"freq":"A"}] {}': None,
        '{"freq":"A"},{"freq":"B"}': None,
        '{"freq":"A"': None,
        "5": None,
        "": None,
    }
    rows = spark.createDataFrame([(k,) for k in lines], "data string").withColumn("p", payload.parse_payload("data"))
    rows = rows.withColumn("n", payload.number_literals("data"))
    found = rows.select("data", payload.is_json_object("data", F.col("p")), payload.payload_text(F.col("p"), F.col("n"), "value")).collect()
    assert {r[0]: r[2] for r in found} == lines
    assert {r[0] for r in found if r[1]} == {k for k, v in lines.items() if v}


def test_number_literals_stay_as_written(spark):
    rng = random.Random(8)
    digits = lambda most: "".join(rng.choices("0123456789", k=rng.randint(1, most)))
    numbers = {str(int(digits(22))) for _ in range(300)} | {f"{int(digits(9))}.{digits(9)}" for _ in range(600)}
    numbers |= {"-" + n for n in numbers} | {n + e for n in list(numbers)[:50] for e in ("e5", "E-3", "e+2")}
    rows = spark.createDataFrame([(n, f'{{"freq":"A","value":{n}}}') for n in numbers], "number string, data string")
    rows = rows.withColumn("p", payload.parse_payload("data")).withColumn("n", payload.number_literals("data"))
    assert rows.where(~payload.payload_text(F.col("p"), F.col("n"), "value").eqNullSafe(F.col("number"))).collect() == []


def test_a_final_line_break_is_not_part_of_a_number(spark):
    row = spark.createDataFrame([("2000\n",)], "t string").select(codes.four_digit_year("t"), codes.whole_number_int("t", trim=False), codes.decimal_double("t"))
    assert tuple(row.first()) == (None, None, None)
