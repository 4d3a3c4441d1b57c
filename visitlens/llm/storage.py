"""Intermediate tables kept in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from visitlens.runtime import hadoop_path, shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once as Parquet under ``spark.checkpoint.dir`` and reads it
    back, so later steps neither recompute it nor depend on one executor."""
    return Steps(df.sparkSession, name).store(df)


class Steps:
    """The tables of a job that repeats a step: each is kept until the next but one is written."""

    def __init__(self, spark, name: str):
        self.spark, self.name, self.paths = spark, name, []

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``stored``; deletes the table that the last one was made from."""
        path = f"{shared_dir(self.spark).rstrip('/')}/{self.name}-{uuid.uuid4().hex}"
        df.write.parquet(path)
        for old in self.paths:
            folder, files = hadoop_path(self.spark, old)
            files.delete(folder, True)
        self.paths = [path]
        return self.spark.read.schema(df.schema).parquet(path)
