import os

from pyspark.sql import functions as F

from helpers import raw_frame, rows_equal, visit_row
from visitlens.sources.tables import read_export_csv, read_sessions_csv


def test_sessions_csv_round_trip_keeps_ids_and_json(spark, tmp_path):
    rows = [visit_row(visitor="007", geo={"city": 'Quote "x", comma', "country": "C"}), visit_row(visitor="0001", visit_id=7)]
    df = raw_frame(spark, rows)
    path = str(tmp_path / "sessions")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = read_sessions_csv(spark, path)
    assert rows_equal(back.collect(), df.collect())


def test_export_csv_with_preamble(spark, tmp_path):
    # Preamble lines as an analytics tool writes them; the figures are made up for the test.
    lines = ["Report", "", "All Web Site Data", "Clients", "20250801-20260731", "",
             "Client Id,Sessions,Avg. Session Duration,Bounce Rate,Revenue,Transactions,Goal Conversion Rate",
             '11.1704067211,3,00:01:05,50.00%,"$1,200.50",1,0.00%', "12.99,1,00:00:10,100.00%,$0.00,0,0.00%"]
    path = tmp_path / "export.csv"
    path.write_text("\n".join(lines) + "\n")
    out = read_export_csv(spark, str(path)).orderBy("client_id").collect()
    assert [r["client_id"] for r in out] == ["11.1704067211", "12.99"]
    assert out[0]["revenue"] == "$1,200.50" and out[0]["sessions"] == "3"


def test_visit_csv_is_read_by_header_in_any_order(spark, tmp_path):
    from visitlens.sources.tables import read_sessions_csv
    (tmp_path / "visits.csv").write_text('channelGrouping,visitId,fullVisitorId\nDirect,7,"007"\n')  # made up for the test
    row = read_sessions_csv(spark, str(tmp_path / "visits.csv")).first()
    assert (row.fullVisitorId, row.visitId, row.channelGrouping, row.device) == ("007", 7, "Direct", None)


def test_changed_files_have_another_signature(spark, tmp_path):
    from visitlens.runtime import file_signature
    path = tmp_path / "table" / "part"
    path.parent.mkdir()
    path.write_text("a")
    before = file_signature(spark, f"file://{path.parent}")
    path.write_text("ab")
    assert len(before) == 1 and file_signature(spark, f"file://{path.parent}") != before


def test_records_span_lines_and_blocks(spark, tmp_path):
    """Files in tiny blocks, with line breaks, quotes and odd lines made up for the test."""
    import csv
    import random

    from visitlens.sources.tables import export_csv_leftovers

    head = ["Client Id", "Sessions", "Avg. Session Duration", "Bounce Rate", "Revenue", "Transactions", "Goal Conversion Rate"]
    rnd, want, odd = random.Random(3), [], []
    pieces = ["1.2", "a,b", 'say "hi"', "two\nlines", "\n", " blank ", "back\\slash", "é", '"', "x\r\ny"]
    for name in ("a.csv", "b.csv"):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            f.write('Report, with "one quote\n\n1,2,3,4,5,6,7\n')
            out = csv.writer(f, lineterminator="\n" if name == "a.csv" else "\r\n")
            out.writerow(head)
            for i in range(60):
                row = [rnd.choice(pieces) for _ in range(7)]
                if i % 20 == 7:
                    out.writerow(row[:6])
                    odd.append(name)
                else:
                    out.writerow(row)
                    want.append(tuple(row))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    session.conf.set("spark.sql.files.openCostInBytes", "1b")
    for reader in (spark, session):
        assert sorted(map(tuple, read_export_csv(reader, str(tmp_path)).collect())) == sorted(want)
        left = export_csv_leftovers(reader, str(tmp_path)).collect()
        assert sorted(r.file.rsplit("/", 1)[1] for r in left if r.kind == "record") == odd
        assert sorted(r.value for r in left if r.kind == "preamble") == ["1,2,3,4,5,6,7"] * 2 + ['Report, with "one quote'] * 2
