"""History before visits, checks of the log and visitor groups, on small built rows (made up for the tests)."""

from pyspark.sql import functions as F

from helpers import raw_frame, visit_row
from visitlens.modeling.segments import MEASURES, fit_segments
from visitlens.operators.history import checked_rows, rule_counts, visit_history
from visitlens.operators.sessions import valid_sessions

DAY = 86_400
VISITOR = "1234567890123456789"


def flat(spark, *rows):
    return valid_sessions(raw_frame(spark, list(rows)))


def test_history_counts_only_what_came_before(spark):
    def rows(last_revenue):
        return [visit_row("a", 1, start=0, totals={"hits": "1", "pageviews": "2", "transactionRevenue": "5"}), visit_row("a", 2, start=30 * DAY),
                visit_row("a", 3, start=30 * DAY), visit_row("a", 4, start=30 * DAY + 1), visit_row("b", 5, start=7),
                visit_row("a", 6, start=40 * DAY, totals={"hits": "1", "pageviews": "9", "transactionRevenue": last_revenue})]

    def history(last_revenue):
        return {r["visitId"]: tuple(r)[3:] for r in visit_history(flat(spark, *rows(last_revenue))).collect()}

    first, second = (0, 0, 0, 0, 0, None, None), (1, 1, 1, 5, 2, 30 * DAY, 30 * DAY)
    assert history("7") == {1: first, 5: first, 2: second, 3: second, 4: (3, 2, 1, 5, 2, 1, 30 * DAY + 1), 6: (4, 3, 1, 5, 2, 10 * DAY - 1, 40 * DAY)}
    assert history("7") == history("0")


def test_rules_that_rows_break(spark):
    good = visit_row(VISITOR, 100, 1, start=1754009866, date=20250731, totals={"hits": "1", "bounces": "1", "newVisits": "1", "pageviews": "1"})
    late = visit_row(VISITOR, 1754009999, 1, start=1754009900, date=20250801, device={"isMobile": True, "deviceCategory": "desktop"},
                     totals={"hits": "1", "pageviews": "2"})
    checked = checked_rows(flat(spark, good, late, visit_row("12", 3, 1, totals={}, device={})).withColumn("split", F.lit("train")))
    broken = {r["visitId"]: set(r["broken"]) for r in checked.collect()}
    assert broken == {100: set(), 1754009999: {"local_day", "visit_id", "visit_order", "mobile", "bounce", "new_visit", "pageviews"},
                      3: {"visitor_id", "local_day", "new_visit"}}
    counts = {(r["split"], r["rule"]): (r["checked"], r["broken"]) for r in rule_counts(checked, ["train", "test"]).collect()}
    assert len(counts) == 18 and counts["train", "mobile"] == (2, 1) and counts["train", "visitor_id"] == (3, 1) and counts["test", "bounce"] == (0, 0)


def test_groups_of_visitors_are_tight(spark):
    groups = [(1, 0, 1.0, 300.0), (40, 0, 3.0, 1.0), (5, 10**8, 20.0, 9.0)]
    rows = [(f"{g}-{i}", *[float(v) * (1 + 0.01 * (i % 5)) for v in values]) for g, values in enumerate(groups) for i in range(40)]
    visitors = spark.createDataFrame(rows, "fullVisitorId string, " + ", ".join(f"{m} double" for m in MEASURES))
    found = fit_segments(visitors, 3).transform(visitors).groupBy("segment").agg(F.collect_set(F.substring("fullVisitorId", 1, 1)).alias("groups")).collect()
    assert sorted(r["groups"] for r in found) == [["0"], ["1"], ["2"]]
