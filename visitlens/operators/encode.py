"""Shared label dictionaries and label encoding.

A dictionary codes the distinct texts of each column 0..n-1 in code point
order, over train and test together, so one value has one code in both
splits.  Values are written as text first: booleans 'True'/'False', integers
in decimal, NULL as 'nan'.  The dictionary is a table, never a driver-side
list: codes come from a distributed ordered index, and encoding joins each
column to its part of the table, broadcasting the smallest parts as long as
their measured bytes together stay under a bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from visitlens.operators.ordering import global_index
from visitlens.runtime import materialize

#: Columns coded by the shared dictionary.
DICTIONARY_COLUMNS = [
    "channelGrouping", "device_browser", "device_deviceCategory", "device_operatingSystem",
    "geoNetwork_city", "geoNetwork_continent", "geoNetwork_country", "geoNetwork_metro", "geoNetwork_networkDomain",
    "geoNetwork_region", "geoNetwork_subContinent", "trafficSource_adContent", "trafficSource_campaign",
    "trafficSource_keyword", "trafficSource_medium", "trafficSource_referralPath", "trafficSource_source",
    "trafficSource_isTrueDirect", "trafficSource_adwordsClickInfo_adNetworkType", "trafficSource_adwordsClickInfo_gclId",
    "trafficSource_adwordsClickInfo_page", "trafficSource_adwordsClickInfo_slot",
    "trafficSource_adwordsClickInfo_isVideoAd", "visitId",
]

#: Bytes of all dictionary parts that are broadcast to one encoding, with 64 for each entry.
BROADCAST_BYTES = 200_000_000


def label_text(c: Column, dtype: T.DataType) -> Column:
    """The text a value is coded by: 'True'/'False', decimal integers, 'nan' for NULL."""
    if isinstance(dtype, T.BooleanType):
        text = F.when(c, F.lit("True")).when(~c, F.lit("False"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("nan"))


def build_dictionary(frames: list[DataFrame], columns: list[str]) -> DataFrame:
    """(column_name, value, code) over the union of ``frames``; materialized."""
    pairs = None
    for df in frames:
        types = {f.name: f.dataType for f in df.schema.fields}
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), label_text(F.col(c), types[c]).alias("value")) for c in columns
        ])).alias("p")).select("p.*")
        pairs = long if pairs is None else pairs.unionByName(long)
    distinct = pairs.groupBy("column_name", "value").agg(F.lit(1).alias("_one")).drop("_one")
    indexed = global_index(distinct, [F.col("column_name").asc(), F.col("value").asc()], "_i")
    starts = indexed.groupBy("column_name").agg(F.min("_i").alias("_start"))
    coded = indexed.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("_i") - F.col("_start")).cast("int").alias("code")
    )
    return materialize(coded)


def encode(df: DataFrame, dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """Replaces each named column by its dictionary code (NULL for a value the
    dictionary lacks); other columns pass unchanged.

    Absent values, often most of a column, take their code without the join; in a
    shuffle join they are spread over all tasks."""
    parts = {r["column_name"]: r for r in dictionary.groupBy("column_name").agg(
        F.sum(F.octet_length("value") + 64).alias("bytes"), F.max(F.when(F.col("value") == "nan", F.col("code"))).alias("absent")).collect()}
    types = {f.name: f.dataType for f in df.schema.fields}
    out, room = df, BROADCAST_BYTES
    for c in sorted(columns, key=lambda c: parts[c]["bytes"] if c in parts else 0):
        part = dictionary.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        size, absent = (parts[c]["bytes"], parts[c]["absent"]) if c in parts else (0, None)
        no_match = F.lit(None).cast("string")
        if size <= room:
            part, room = F.broadcast(part), room - size
        else:
            no_match = F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string"))
        key = F.when(F.col(c).isNull(), no_match).otherwise(label_text(F.col(c), types[c]))
        out = out.withColumn(f"_v_{c}", key).join(part, f"_v_{c}", "left")
        out = out.withColumn(c, F.when(F.col(c).isNull(), F.lit(absent).cast("int")).otherwise(F.col(f"_c_{c}"))).drop(f"_v_{c}", f"_c_{c}")
    return out.select(*df.columns)


def split_drift(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """Per column, how far the values of test sessions differ from those of train:
    distinct values, values that train lacks, and half the summed differences of shares."""
    rows = {r["split"]: r["count"] for r in sessions.groupBy("split").count().collect()}
    types = {f.name: f.dataType for f in sessions.schema.fields}
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), label_text(F.col(c), types[c]).alias("value")) for c in columns]))
    train, test = (F.count_if(F.col("split") == s).alias(s) for s in ("train", "test"))
    counts = sessions.select("split", values.alias("v")).groupBy("v.column_name", "v.value").agg(train, test)
    of_train, of_test = (F.col(s) / F.lit(max(rows.get(s, 0), 1)) for s in ("train", "test"))
    unseen = F.col("train") == 0
    return counts.groupBy("column_name").agg(
        F.count_if(F.col("train") > 0).alias("train_values"), F.count_if(F.col("test") > 0).alias("test_values"),
        F.count_if(unseen).alias("unseen_values"), (F.sum(F.when(unseen, F.col("test")).otherwise(0)) / F.lit(max(rows.get("test", 0), 1))).alias("unseen_share"),
        (F.sum(F.abs(of_train - of_test)) / 2).alias("distribution_gap"))
