"""The readable cleaned sessions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from visitlens.operators.profile import constant_columns

#: Counts whose absence means zero.
ZERO_FILLED = ["totals_pageviews", "totals_bounces", "totals_newVisits", "trafficSource_adwordsClickInfo_page"]
#: Traffic columns whose gaps read 'N/A'; they become text.
NA_FILLED = [
    "trafficSource_adContent", "trafficSource_adwordsClickInfo_slot", "trafficSource_adwordsClickInfo_isVideoAd",
    "trafficSource_adwordsClickInfo_adNetworkType", "trafficSource_adwordsClickInfo_gclId",
    "trafficSource_isTrueDirect", "trafficSource_referralPath", "trafficSource_keyword",
]
ALWAYS_DROPPED = ["sessionId", "trafficSource_campaignCode"]


def na_text(c: str, dtype: T.DataType):
    col = F.col(c)
    if isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("True")).when(~col, F.lit("False"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit("N/A"))


def clean_sessions(flat: DataFrame, train_split: str = "train") -> DataFrame:
    """Drops columns constant in the train split (NULL counting as a value),
    sessionId and campaignCode; zero-fills revenue in train and the counts
    everywhere; fills traffic gaps with 'N/A'.  ``flat`` has a ``split`` column."""
    train = flat.where(F.col("split") == train_split).drop("split")
    constant = [r["column_name"] for r in constant_columns(train).collect()]
    keep = [c for c in flat.columns if c not in set(constant) | set(ALWAYS_DROPPED)]
    types = {f.name: f.dataType for f in flat.schema.fields}
    fills = {}
    if "totals_transactionRevenue" in keep:
        fills["totals_transactionRevenue"] = F.when(
            F.col("split") == train_split, F.coalesce(F.col("totals_transactionRevenue"), F.lit(0).cast("bigint"))
        ).otherwise(F.col("totals_transactionRevenue"))
    for c in ZERO_FILLED:
        if c in keep:
            fills[c] = F.coalesce(F.col(c), F.lit(0).cast(types[c]))
    for c in NA_FILLED:
        if c in keep:
            fills[c] = na_text(c, types[c])
    return flat.select(*keep).withColumns(fills)
