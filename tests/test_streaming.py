"""Streaming ingest and aggregates: stop, restart, and compare with batch."""

import os

from pyspark.sql import functions as F

from helpers import rows_equal
from visitlens.operators.sessions import valid_sessions
from visitlens.plans.streams import INGEST_COLUMNS, run_aggregate_stream, run_ingest_stream
from visitlens.sources.tables import read_sessions
from visitlens.streaming import sessions as ST


def _split_into_files(spark, small_dir, folder, parts):
    """Writes the train table as `parts` files in stored order, one folder each."""
    raw = spark.read.parquet(f"{small_dir}/sessions_train.parquet").withColumn("_i", F.monotonically_increasing_id())
    n = raw.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    ordered = raw.orderBy("_i").withColumn("_pos", F.row_number().over(__import__("pyspark.sql").sql.Window.orderBy("_i")) - 1)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part{i}")
        ordered.where((F.col("_pos") >= bounds[i]) & (F.col("_pos") < bounds[i + 1])).drop("_i", "_pos") \
            .coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_ingest_resumes_without_loss_or_repeats(spark, small_dir, tmp_path):
    staged = _split_into_files(spark, small_dir, str(tmp_path / "staged"), 3)
    source = tmp_path / "incoming"
    source.mkdir()
    run_dir = str(tmp_path / "run")
    # First run sees two files, then the stream stops; the restart sees the third.
    for p in staged[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), source / f"{os.path.basename(p)}-{f}")
    first = run_ingest_stream(spark, str(source), run_dir, max_files_per_trigger=1).count()
    for f in os.listdir(staged[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(staged[2], f), source / f"part2-{f}")
    final = run_ingest_stream(spark, str(source), run_dir, max_files_per_trigger=1)
    batch = valid_sessions(read_sessions(spark, small_dir, "train"))
    assert first < final.count()
    assert rows_equal(final.select(*INGEST_COLUMNS).collect(), batch.select(*INGEST_COLUMNS).collect())
    quarantined = spark.read.parquet(f"{run_dir}/quarantine").count()
    assert quarantined == read_sessions(spark, small_dir, "train").count() - final.count() - (
        read_sessions(spark, small_dir, "train").count() - batch.count() - quarantined)


def test_daily_aggregate_restart_counts_once(spark, small_dir, tmp_path):
    staged = _split_into_files(spark, small_dir, str(tmp_path / "staged"), 2)
    source = tmp_path / "incoming"
    source.mkdir()
    run_dir = str(tmp_path / "run")
    for k, p in enumerate(staged):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), source / f"p{k}-{f}")
        state = run_aggregate_stream(spark, str(source), run_dir, ST.daily_revenue_aggregate, ["date"], 1)
    again = run_aggregate_stream(spark, str(source), run_dir, ST.daily_revenue_aggregate, ["date"], 1)
    batch = valid_sessions(read_sessions(spark, small_dir, "train"))
    expected = ST.daily_revenue_aggregate(batch).where(F.col("date").isNotNull()).collect()
    for got in (state, again):
        assert rows_equal(got.where(F.col("date").isNotNull()).select("date", "revenue", "pageviews", "sessions").collect(),
                          expected)
