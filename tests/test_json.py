from pyspark.sql import functions as F
from cinerank.functions.json import is_json, is_json_object


def test_accepts_exactly_one_value(spark):
    good = ['{"a":[1]}', ' {} ', '[1,2]', '"x"', "-1.5e3", "null"]
    bad = ['{"a":[1]} {"b":2}', '{"a":[1]}}', "[1] [2]", "1,2", "", "{", None]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    rows = df.select("t", is_json(df.t).alias("any"), is_json_object(df.t).alias("object")).collect()
    assert [r["any"] for r in rows] == [True] * len(good) + [False] * len(bad)
    assert [r["t"] for r in rows if r["object"]] == good[:2]


def test_a_key_named_twice_is_valid_json(spark):
    from cinerank.functions.json import is_json, is_json_object, parse, top_level_string
    from cinerank.session import accept_repeated_keys

    accept_repeated_keys(spark)
    rows = spark.createDataFrame([('{"a":"x","a":"y"}',)], "body string")
    text = F.col("body")
    assert tuple(rows.select(is_json(text), is_json_object(text), top_level_string(parse(text), "a")).first()) == (
        True, True, "y")
