"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from helpers import rows_equal
from visitlens.plans import approx, streams


def _duck(data_dir):
    con = duckdb.connect()
    for t in ["sessions_train", "sessions_test", "export_train", "export_test", "client_links"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def test_stream_matches_batch(spark, small_dir):
    con = _duck(small_dir)
    for name in ["stream_daily_revenue", "stream_visitor_buy_scores"]:
        df = getattr(streams, name)(spark, small_dir)
        assert rows_equal(df.collect(), con.execute(getattr(streams, f"{name.upper()}_SQL")).fetchall())
