from pyspark.sql import functions as F
from visitlens.operators.encode import build_dictionary, encode
from visitlens.operators.export import enrich, match_audit
from visitlens.operators.reports import geography_report
from visitlens.operators.visitors import buy_probability, visitor_summary


def test_dictionary_is_shared_dense_and_code_point_ordered(spark):
    train = spark.createDataFrame([("2",), ("10",)], "v string")
    test = spark.createDataFrame([(None,), ("zoo",)], "v string")
    d = {r["value"]: r["code"] for r in build_dictionary([train, test], ["v"]).collect()}
    assert d == {"10": 0, "2": 1, "nan": 2, "zoo": 3}
    coded = encode(test.union(spark.createDataFrame([("new",)], "v string")), build_dictionary([train, test], ["v"]), ["v"])
    assert [r["v"] for r in coded.collect()] == [2, 3, None]


def test_booleans_coded_as_capitalised_text(spark):
    df = spark.createDataFrame([(True,), (False,), (None,)], "b boolean")
    d = {r["value"]: r["code"] for r in build_dictionary([df], ["b"]).collect()}
    assert d == {"False": 0, "True": 1, "nan": 2}


def _export(spark, keys):
    return spark.createDataFrame(
        [("train", f"9.{k}" if k else "nodot", k, 3, 10, 0.0, 5.0, 1, 0.0) for k in keys],
        "split string, client_id string, visitId string, ext_sessions bigint, ext_avg_session_seconds bigint, "
        "ext_bounce_rate double, ext_revenue double, ext_transactions bigint, ext_goal_conversion_rate double",
    )


def test_enrich_left_join_fans_out_and_zero_fills(spark):
    sessions = spark.createDataFrame([("train", "a", 10), ("train", "b", 20)], "split string, fullVisitorId string, visitId long")
    out = enrich(sessions, _export(spark, ["20", "20", "30", None])).collect()
    by = {}
    for r in out:
        by.setdefault(r["visitId"], []).append(r)
    assert len(by[10]) == 1 and by[10][0]["matched"] is False and by[10][0]["ext_sessions"] == 0
    assert len(by[20]) == 2 and all(r["matched"] for r in by[20])
    audit = match_audit(sessions, _export(spark, ["20", "20", "30", None])).collect()[0]
    assert (audit["sessions"], audit["matched_sessions"], audit["export_rows"], audit["export_rows_no_visit_id"],
            audit["export_rows_unmatched"], audit["joined_rows"], audit["max_fanout"]) == (2, 1, 4, 1, 1, 3, 2)


def test_buy_probability_and_geography_cases(spark):
    s = spark.createDataFrame([("v", 7, 5), ("v", 8, 9), ("w", 0, None)],
                              "fullVisitorId string, visitNumber long, totals_transactionRevenue long")
    got = {r["fullVisitorId"]: r["buy_probability"] for r in buy_probability(visitor_summary(s)).collect()}
    assert got == {"v": 0.25, "w": None}
    g = spark.createDataFrame([("X", "K", "S", 0), ("X", "K", "S", None), ("X", "K", "S", 9), (None, "K", "S", 1)],
                              "geoNetwork_country string, geoNetwork_continent string, geoNetwork_subContinent string, "
                              "totals_transactionRevenue long")
    rows = {(r["level"], r["value"]): r for r in geography_report(g).collect()}
    x = rows[("country", "X")]
    assert (x["sessions"], x["revenue_count"], x["nonzero_revenue_count"], x["mean_revenue"]) == (3, 3, 1, 3.0)
    assert ("country", None) not in rows and rows[("continent", "K")]["sessions"] == 4


def test_hot_export_keys_are_salted_without_changing_the_join(spark):
    sessions = spark.createDataFrame(
        [("train", f"v{i}", 20 if i % 3 else 10 + i) for i in range(30)], "split string, fullVisitorId string, visitId long"
    )
    export = _export(spark, ["20"] * 25 + ["11", "13", None, "99"])
    cols = ["fullVisitorId", "visitId", "ext_sessions", "matched"]
    plain = enrich(sessions, export, hot_key_rows=10_000).select(*cols).collect()
    salted = enrich(sessions, export, hot_key_rows=4).select(*cols).collect()
    assert sorted(salted) == sorted(plain)
    assert len(plain) == 20 * 25 + 10
