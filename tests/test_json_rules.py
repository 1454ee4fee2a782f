"""Message parsing rules: which values are JSON objects and how keys are read."""

from pyspark.sql import functions as F

from landfall.functions import json as J


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_only_whole_objects_parse(spark):
    kept = ["{}", '{"a":1}', ' {"a":1}\n', '{"a":1,"a":2}']
    dropped = ["{bad", "[1]", "12", "null", "", "\u0000{}", '{"a":1,}', '{"a":1} x', '"s"', None]
    assert all(v is not None for v in one_column(spark, kept, J.parse_object))
    assert all(v is None for v in one_column(spark, dropped, J.parse_object))


def test_last_repeated_key_wins(spark):
    got = one_column(spark, ['{"a":1,"a":2,"b":3}'], lambda c: J.field_text(J.parse_object(c), "a"))
    assert got == ["2"]


def test_text_of_values(spark):
    doc = '{"s":"x|y","n":12,"f":12345678.90,"b":true,"o":{"z":1,"a":[1, 2]},"nul":null}'
    got = {}
    for k in ["s", "n", "f", "b", "o", "nul", "missing"]:
        got[k] = one_column(spark, [doc], lambda c, k=k: J.field_text(J.parse_object(c), k))[0]
    assert got == {"s": "x|y", "n": "12", "f": "12345678.9", "b": "true", "o": '{"a":[1,2],"z":1}', "nul": None,
                   "missing": None}


def test_lenient_integers(spark):
    doc = '{"q":"100","n":27,"f":1.5,"big":99999999999,"neg":"-3","sp":" 4","na":"n/a","t":true}'
    got = {}
    for k in ["q", "n", "f", "big", "neg", "sp", "na", "t"]:
        got[k] = one_column(spark, [doc], lambda c, k=k: J.field_integer(J.parse_object(c), k, "int"))[0]
    assert got == {"q": 100, "n": 27, "f": None, "big": None, "neg": -3, "sp": None, "na": None, "t": None}


def test_json_types(spark):
    doc = '{"i":3,"s":"3","d":3.5}'

    def obj(c):
        return J.parse_object(c)

    assert one_column(spark, [doc], lambda c: J.is_json_integer(obj(c), "i")) == [True]
    assert one_column(spark, [doc], lambda c: J.is_json_integer(obj(c), "s")) == [False]
    assert one_column(spark, [doc], lambda c: J.is_json_integer(obj(c), "d")) == [False]
    assert one_column(spark, [doc], lambda c: J.is_json_string(obj(c), "s")) == [True]


def test_number_text(spark):
    doc = '{"a":50.10,"b":67.00,"c":-3,"d":12345678.90,"e":1e3,"f":99999999999999999999999,"g":0.5}'
    got = {}
    for k in "abcdefg":
        got[k] = one_column(spark, [doc], lambda c, k=k: J.field_text(J.parse_object(c), k))[0]
    assert got == {"a": "50.1", "b": "67.0", "c": "-3", "d": "12345678.9", "e": "1000.0",
                   "f": "99999999999999999999999", "g": "0.5"}
