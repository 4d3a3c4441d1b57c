"""Command line: run one named query over a folder of tables.

    python -m visitlens reports.daily_revenue /data/tables --out /data/out/daily_revenue
    python -m visitlens visitors.top_buyers /data/tables --show 10

The name is ``<module>.<function>`` of ``visitlens.plans``.  Without ``--out``
the result is shown; with it, written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from visitlens.runtime import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="visitlens")
    parser.add_argument("query", help="module.function under visitlens.plans, e.g. reports.daily_revenue")
    parser.add_argument("data_dir", help="folder holding sessions_*.parquet and export_*.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; omit under spark-submit")
    args = parser.parse_args()
    module, function = args.query.rsplit(".", 1)
    fn = getattr(importlib.import_module(f"visitlens.plans.{module}"), function)
    spark = build_session(args.master)
    df = fn(spark, args.data_dir)
    if args.out:
        df.write.parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
