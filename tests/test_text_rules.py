"""Tokenising and delimited parsing rules."""

from pyspark.sql import functions as F

from landfall.functions.text import java_split, sanitize, space_tokens
from landfall.operators.delimited import named_id, sensor_reading, vehicle_reading


def column(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_space_tokens(spark):
    got = column(spark, ["a  b  ", " a", "", "  ", "x\ty z"], space_tokens)
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty", "z"]]


def test_whitespace_split_drops_trailing_empties(spark):
    got = column(spark, [" a", "a\tb\r\n", "", " ", "a  b"], lambda c: java_split(c, "[ \t\r\n]"))
    assert got == [["", "a"], ["a", "b"], [""], [], ["a", "", "b"]]


def test_sanitize(spark):
    assert column(spark, ["x|y\r\nz", None], sanitize) == ["x,yz", ""]


def test_sensor_lines(spark):
    df = spark.createDataFrame([(v,) for v in ["s1 10 3", "s1  10 3", "s1 10", "s1 x 3", "s1 10 3\r", "", None,
                                               "s1 10 3 extra", "s1 -5 +2"]], "line string")
    rows = df.select(*sensor_reading(F.col("line"), " ")).collect()
    got = [(r["id"], r["ts"], r["vc"], r["reject_reason"]) for r in rows]
    assert got == [
        ("s1", 10, 3, None), ("s1", None, 10, "bad_number"), ("s1", 10, None, "too_few_fields"),
        ("s1", None, 3, "bad_number"), ("s1", 10, None, "bad_number"), ("", None, None, "empty"),
        (None, None, None, "empty"), ("s1", 10, 3, None), ("s1", -5, 2, None),
    ]


def test_vehicle_lines(spark):
    df = spark.createDataFrame([(v,) for v in ["1001 1 12", "1001 1", "1001 x 12", "C 63.50 5", "C 1e3 5"]], "line string")
    rows = df.select(*vehicle_reading(F.col("line"))).collect()
    got = [(r["car_no"], r["speed"], r["ts"], r["reject_reason"]) for r in rows]
    assert got == [("1001", 1.0, 12, None), ("1001", 1.0, None, "too_few_fields"), ("1001", None, 12, "bad_number"),
                   ("C", 63.5, 5, None), ("C", None, 5, "bad_number")]


def test_named_ids_honour_quotes(spark):
    lines = ['1,plain', '2,"Smith, Jo"', '3,"say ""hi"""', '4', 'x,name', '5,', '6,a,b', '7,name\r', '']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    rows = df.select(*named_id(F.col("line"))).collect()
    got = [(r["id"], r["name"], r["reject_reason"]) for r in rows]
    assert got == [
        (1, "plain", None), (2, "Smith, Jo", None), (3, 'say "hi"', None), (4, None, "too_few_fields"),
        (None, "name", "bad_number"), (5, "", None), (6, "a", None), (7, "name", None), (None, None, "empty"),
    ]
