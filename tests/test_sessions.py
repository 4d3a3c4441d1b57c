from pyspark.sql import functions as F

from helpers import raw_frame, visit_row
from visitlens.operators import sessions
from visitlens.operators.sessions import flatten_valid, malformed_rows, valid_sessions
from visitlens.plans.inputs import PLACE, train_rows_in_order
from visitlens.plans.prep import assign_folds
from visitlens.schemas import JSON_COLUMNS


def test_ids_kept_as_text_and_leaves_typed(spark):
    rows = [visit_row(visitor="007", totals={"visits": "1", "hits": 24, "pageviews": "3", "transactionRevenue": "5000000"},
                      traffic={"source": "s", "isTrueDirect": True, "adwordsClickInfo": {"page": "1", "isVideoAd": False}})]
    out = valid_sessions(raw_frame(spark, rows)).collect()[0]
    assert out["fullVisitorId"] == "007"
    assert out["totals_hits"] == 24 and out["totals_pageviews"] == 3
    assert out["totals_transactionRevenue"] == 5000000
    assert out["trafficSource_isTrueDirect"] is True
    assert out["trafficSource_adwordsClickInfo_page"] == 1
    assert out["trafficSource_adwordsClickInfo_isVideoAd"] is False
    assert out["totals_bounces"] is None and out["trafficSource_keyword"] is None


def test_non_integer_text_is_null(spark):
    rows = [visit_row(totals={"hits": "12a", "pageviews": "1.5"})]
    out = valid_sessions(raw_frame(spark, rows)).collect()[0]
    assert out["totals_hits"] is None and out["totals_pageviews"] is None


def test_exact_repeats_count_once_and_split_days_stay(spark):
    a = visit_row(visit_id=1, date=20250801)
    midnight = visit_row(visit_id=1, date=20250802, totals={"hits": "2"})
    rows = [a, a, a, midnight]
    out = valid_sessions(raw_frame(spark, rows))
    assert out.count() == 2
    assert valid_sessions(raw_frame(spark, rows), exact=True).count() == 2


def test_malformed_rows_name_first_bad_cell(spark):
    # Cut-off and non-object cells, made up for the test.
    rows = [
        visit_row(visit_id=1),
        visit_row(visit_id=2, traffic='{"campaign": "(not set)", "source": "sea'),
        visit_row(visit_id=3, geo="[1, 2]", traffic='{"cut'),
        visit_row(visit_id=4, totals='"just text"'),
    ]
    raw = raw_frame(spark, rows)
    bad = {r["sessionId"]: r["bad_cell"] for r in malformed_rows(raw, "train").collect()}
    assert bad == {"007_2": "trafficSource", "007_3": "geoNetwork", "007_4": "totals"}
    assert valid_sessions(raw).count() == 1


def test_unicode_and_long_text_kept_exactly(spark):
    city = "Bärenfurt  Ünter  " + "x" * 500
    rows = [visit_row(geo={"city": city, "country": "Ísland"})]
    out = valid_sessions(raw_frame(spark, rows)).collect()[0]
    assert out["geoNetwork_city"] == city and out["geoNetwork_country"] == "Ísland"


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString(), df._jdf.queryExecution().sparkPlan().toString()


def test_cells_are_parsed_together_and_repeats_dropped_without_sorting(spark):
    rows = raw_frame(spark, [visit_row(), visit_row(), visit_row(number=2)])
    assert _plan(flatten_valid(rows))[0].count("from_json(") == 2  # all cells, and the ad click within
    assert "SortAggregate" not in _plan(valid_sessions(rows))[1] and valid_sessions(rows).count() == 2


def test_no_task_holds_more_than_its_share_of_a_large_table(spark, monkeypatch):
    monkeypatch.setattr(sessions, "FLAT_TASK_ROWS", 20)
    distinct = valid_sessions(raw_frame(spark, [visit_row(visit_id=i) for i in range(1_000)] * 2))
    held = [r["count"] for r in distinct.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1_000 and max(held) <= 40


def test_rows_alike_but_for_their_cells_keep_the_order_of_the_raw_rows(spark, tmp_path):
    """Values are made up; only rows that tie in time, session and date are ordered by their JSON text."""
    hits = [{"visits": "1", "hits": h} for h in ("3", "1", "2")]
    rows = [visit_row(totals=h) for h in hits] + [visit_row(totals=hits[0]), visit_row(visitor="1", start=5), visit_row(totals="{")]
    for split in ("train", "test"):
        raw_frame(spark, rows).write.parquet(str(tmp_path / f"sessions_{split}.parquet"))
    placed, _ = train_rows_in_order(spark, str(tmp_path), "totals_hits")
    assert not set(placed.columns) & set(JSON_COLUMNS)
    assert [r.totals_hits for r in placed.orderBy(*PLACE).collect()] == [1, 1, 2, 3]
    folds = sorted((r.row_index, r.sessionId, r.fold) for r in assign_folds(spark, str(tmp_path), 2).collect())
    assert folds == [(0, "1_100", 0), (1, "007_100", 0), (2, "007_100", 1), (3, "007_100", 1)]
