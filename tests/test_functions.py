import math

from pyspark.sql import functions as F

from visitlens.functions.calendar import parse_compact_date, utc_hour, weekday0
from visitlens.functions.measures import (
    count_text, duration_text, is_high_hits, money_text, pageviews_per_hit, percent_text, visit_id_from_client_id,
)
from visitlens.functions.text import normalize_keyword_text


def test_compact_dates_and_weekday(spark):
    df = spark.createDataFrame([(20240101,), (20241301,), (None,)], "d int")
    out = df.select(parse_compact_date("d").alias("day")).select("day", weekday0(F.col("day")).alias("wd")).collect()
    assert str(out[0]["day"]) == "2024-01-01" and out[0]["wd"] == 0
    assert out[1]["day"] is None and out[2]["day"] is None


def test_utc_hour_independent_of_session_zone(spark):
    df = spark.createDataFrame([(1754009866,)], "t long")
    assert df.select(utc_hour("t")).first()[0] == 0 + (1754009866 % 86400) // 3600


def test_pageviews_per_hit_and_high_hits(spark):
    df = spark.createDataFrame([(3, 6), (3, 0), (0, 0), (None, 4)], "pv int, h int")
    got = [r[0] for r in df.select(pageviews_per_hit("pv", "h")).collect()]
    assert got == [0.5, 0.0, 0.0, 0.0]
    df2 = spark.createDataFrame([(5, 5), (6, None), (1, None)], "h int, pv int")
    assert [r[0] for r in df2.select(is_high_hits("h", "pv")).collect()] == [0, 1, 0]


def test_visit_id_after_first_dot(spark):
    df = spark.createDataFrame([("1.2.3",), ("12",), (" 5.77 ",), ("1.2.1700000000",)], "c string")
    assert [r[0] for r in df.select(visit_id_from_client_id("c")).collect()] == ["2.3", None, "77 ", "2.1700000000"]


def test_export_measure_parsers(spark):
    df = spark.createDataFrame([("1,024", "00:01:05", "50.00%", "$1,200.50"), (None, "bad", "x%", "$")],
                               "s string, d string, p string, m string")
    r = df.select(count_text("s"), duration_text("d"), percent_text("p"), money_text("m")).collect()
    assert tuple(r[0]) == (1024, 65, 50.0, 1200.5)
    assert tuple(r[1]) == (None, None, None, None)


def test_keyword_normalisation_law():
    assert normalize_keyword_text("  Water   BOTTLE ") == normalize_keyword_text("water bottle") == "water bottle"
    assert normalize_keyword_text("ｗａｔｅｒ　bottle") == "water bottle"
    assert normalize_keyword_text("   ") == ""


def test_dates_and_integers_keep_or_lose_the_whole_value(spark):
    from visitlens.functions.calendar import parse_compact_date
    from visitlens.functions.json_cells import integer_text
    dates = spark.createDataFrame([("20250801",), ("202508011",), ("250801",), ("20250231",)], "d string").select(parse_compact_date("d").alias("d")).collect()
    assert [str(r.d) for r in dates] == ["2025-08-01", "None", "None", "None"]
    numbers = spark.createDataFrame([("1000000000000000000",), ("000000000000000000005",), ("99999999999999999999",)], "n string")
    assert [r.n for r in numbers.select(integer_text(numbers.n).alias("n")).collect()] == [10**18, 5, None]
