"""Inputs that are nearly right, on small built rows (made up for the tests)."""

import csv

import pytest
from pyspark.sql import functions as F

from helpers import raw_frame, visit_row
from visitlens.operators import schema_discovery
from visitlens.operators.approx import heavy_hitters
from visitlens.operators.encode import build_dictionary, encode
from visitlens.operators.ordering import exact_quantiles
from visitlens.operators.schema_discovery import discover_json_schema
from visitlens.operators.sessions import malformed_rows, valid_sessions
from visitlens.plans.inputs import sessions
from visitlens.sources.tables import export_csv_leftovers, read_export_csv


@pytest.mark.parametrize("clicks", ['"text"', "[1, 2]", "null", "{}"])
def test_ad_clicks_of_another_kind_leave_the_row_valid(spark, clicks):
    rows = raw_frame(spark, [visit_row(traffic='{"source": "s", "adwordsClickInfo": %s}' % clicks)])
    found = valid_sessions(rows).collect()
    assert [(r["trafficSource_source"], r["trafficSource_adwordsClickInfo_gclId"]) for r in found] == [("s", None)]


def test_ad_clicks_are_read(spark):
    rows = raw_frame(spark, [visit_row(traffic={"adwordsClickInfo": {"gclId": "g\"1", "page": "2", "isVideoAd": False}})])
    r = valid_sessions(rows).first()
    assert (r["trafficSource_adwordsClickInfo_gclId"], r["trafficSource_adwordsClickInfo_page"],
            r["trafficSource_adwordsClickInfo_isVideoAd"]) == ('g"1', 2, False)


@pytest.mark.parametrize("cell", ['{"hits": "1"} x', '{"hits": "1"}, {"hits": "2"}', "{'hits': '1'}", '{"hits": "1"}] x', '{"hits": "1"}} x', '{"hits": "1"}]', '{"hits": "1"}, "more": 2',
                                  '[{"hits": "1"}]', '{"hits": "1', "", "null", "3"])
def test_cells_that_are_no_single_object(spark, cell):
    rows = raw_frame(spark, [visit_row(totals=cell)])
    assert valid_sessions(rows).count() == 0
    assert [r["bad_cell"] for r in malformed_rows(rows, "train").collect()] == ["totals"]


def test_schema_has_leaves_of_any_depth(spark):
    deep = {"a": {"b": {"c": {"d": {"e": {"f": 1}}}}}, "none": None, "empty": {}}
    rows = raw_frame(spark, [visit_row(device=deep), visit_row(device={"a": "x"})]).withColumn("split", F.lit("train"))
    found = {r["path"]: (r["value_type"], r["rows_present"]) for r in discover_json_schema(rows, ["device"]).collect()}
    assert found == {"device_a_b_c_d_e_f": ("integer", 1), "device_a": ("string", 1)}


def test_schema_without_deep_objects_takes_one_scan(spark, monkeypatch):
    scans, observe = [], schema_discovery.leaf_observations
    monkeypatch.setattr(schema_discovery, "leaf_observations", lambda *how: scans.append(how) or observe(*how))
    rows = raw_frame(spark, [visit_row(traffic={"source": "s", "adwordsClickInfo": {"page": 1}})]).withColumn("split", F.lit("train"))
    found = {r["path"] for r in discover_json_schema(rows, ["trafficSource"]).collect()}
    assert found == {"trafficSource_source", "trafficSource_adwordsClickInfo_page"} and len(scans) == 1


def test_export_line_with_a_missing_field_is_reported(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text('# report\n\nClient Id,Sessions,Avg. Session Duration,Bounce Rate,Revenue,Transactions,Goal Conversion Rate\n'
                    '1.2,"1,024",00:00:10,5%,$1,0,0%\n3.4,7,00:00:10,5%,$1,0\n')
    assert [r["sessions"] for r in read_export_csv(spark, str(path)).collect()] == ["1,024"]
    assert [r["value"] for r in export_csv_leftovers(spark, str(path)).orderBy("line").collect()] == ["# report", "3.4,7,00:00:10,5%,$1,0"]


def test_sessions_from_csv_files(spark, tmp_path):
    rows = [visit_row(visitor="0071"), visit_row(visitor="0072")]
    for split in ("train", "test"):
        with open(tmp_path / f"sessions_{split}.csv", "w", newline="") as f:
            out = csv.writer(f)
            names = raw_frame(spark, rows).columns
            out.writerow(names[::-1])
            out.writerows(r[::-1] for r in rows)
    assert sorted(r["fullVisitorId"] for r in sessions(spark, str(tmp_path)).collect()) == ["0071", "0072"]


def test_codes_without_broadcast(spark, monkeypatch):
    df = spark.createDataFrame([("b", 1), (None, 2), ("a", 3), (None, 4), ("nan", 5)], "x string, n int")
    dictionary = build_dictionary([df], ["x"])
    for room in (10**6, 0):
        monkeypatch.setattr("visitlens.operators.encode.BROADCAST_BYTES", room)
        assert sorted((r["n"], r["x"]) for r in encode(df, dictionary, ["x"]).collect()) == [(1, 1), (2, 2), (3, 0), (4, 2), (5, 2)]


def test_quantiles_over_several_stretches_of_ranks(spark, monkeypatch):
    df = spark.createDataFrame([("g", 1, 2), ("g", 5, 7), ("g", 9, 1), (None, 4, 2)], "g string, v int, n long")
    for stretch, most in ((1_000_000, 200_000), (2, 0)):
        monkeypatch.setattr("visitlens.operators.ordering.RANK_STRETCH", stretch)
        monkeypatch.setattr("visitlens.operators.ordering.BROADCAST_TARGET_ROWS", most)
        found = {(r["g"], r["q"]): (r["quantile"], r["rows"]) for r in exact_quantiles(df, "g", "v", "n", [0.0, 0.15, 1.0]).collect()}
        assert found[("g", 0.0)] == (1.0, 10) and found[("g", 1.0)] == (9.0, 10) and found[(None, 0.15)] == (4.0, 2)
        assert abs(found[("g", 0.15)][0] - 2.4) < 1e-9


def test_heavy_hitters(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 10 < 3, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("value"))
    assert [(r["value"], abs(r["approx_count"] - 6000) <= 20) for r in heavy_hitters(df).collect()] == [("hot", True)]
