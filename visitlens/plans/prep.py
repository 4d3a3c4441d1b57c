"""Model preparation queries: dictionary, encoding, cleaning, folds, shuffles and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from visitlens.functions.measures import revenue_or_zero
from visitlens.operators import clean as CL
from visitlens.operators import correlation as CO
from visitlens.operators import encode as EN
from visitlens.operators.ordering import assign_folds as assign_folds_op, permute_columns as permute_op
from visitlens.operators.sessions import with_split
from visitlens.plans.inputs import PLACE, ROW_ORDER, both_splits, sessions, train_rows_in_order
from visitlens.plans.sql_common import TRAIN, valid_sessions_cte
from visitlens.runtime import written
from visitlens.schemas import JSON_COLUMNS, SCALAR_COLUMNS

def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared code table of the 24 category and identifier columns."""
    frames = [sessions(spark, data_dir, "train"), sessions(spark, data_dir, "test")]
    return EN.build_dictionary(frames, EN.DICTIONARY_COLUMNS)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which encoded columns differ between train and test, and so mislead a model."""
    return EN.split_drift(both_splits(spark, data_dir), EN.DICTIONARY_COLUMNS)


ENCODED_COLUMNS = [
    "split", "fullVisitorId", "date", "visitNumber", "visitStartTime", "device_isMobile", "totals_hits",
    "totals_pageviews", "totals_bounces", "totals_newVisits", "totals_transactionRevenue", "channelGrouping",
    "device_browser", "device_deviceCategory", "device_operatingSystem", "geoNetwork_city", "geoNetwork_continent",
    "geoNetwork_country", "geoNetwork_metro", "geoNetwork_networkDomain", "geoNetwork_region", "geoNetwork_subContinent",
    "trafficSource_adContent", "trafficSource_adwordsClickInfo_adNetworkType", "trafficSource_adwordsClickInfo_gclId",
    "trafficSource_adwordsClickInfo_page", "trafficSource_adwordsClickInfo_slot", "trafficSource_campaign",
    "trafficSource_keyword", "trafficSource_medium", "trafficSource_referralPath", "trafficSource_source",
    "trafficSource_adwordsClickInfo_isVideoAd", "trafficSource_isTrueDirect", "visitId",
]


def encoded_sessions(spark: SparkSession, data_dir: str, dictionary: DataFrame | None = None) -> DataFrame:
    """Both splits with the 24 dictionary columns replaced by their codes; revenue
    zero-filled in train only.  Keeps every flat column."""
    flat = both_splits(spark, data_dir)
    dictionary = dictionary if dictionary is not None else EN.build_dictionary(
        [sessions(spark, data_dir, "train"), sessions(spark, data_dir, "test")], EN.DICTIONARY_COLUMNS
    )
    coded = EN.encode(flat, dictionary, EN.DICTIONARY_COLUMNS)
    rev = F.when(F.col("split") == "train", revenue_or_zero()).otherwise(F.col("totals_transactionRevenue"))
    return coded.withColumn("totals_transactionRevenue", rev)


def encode_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the code table and both splits with codes; returns the latter."""
    dictionary = written(label_dictionary(spark, data_dir), "dictionary")
    return written(encoded_sessions(spark, data_dir, dictionary).select(*ENCODED_COLUMNS), "encoded-sessions")


CLEAN_COLUMNS = [
    "split", "fullVisitorId", "visitId", "visitNumber", "visitStartTime", "date", "channelGrouping", "device_browser",
    "device_operatingSystem", "device_deviceCategory", "device_isMobile", "geoNetwork_continent",
    "geoNetwork_subContinent", "geoNetwork_country", "geoNetwork_region", "geoNetwork_metro", "geoNetwork_city",
    "geoNetwork_networkDomain", "totals_hits", "totals_pageviews", "totals_bounces", "totals_newVisits",
    "totals_transactionRevenue", "trafficSource_campaign", "trafficSource_source", "trafficSource_medium",
    "trafficSource_keyword", "trafficSource_adContent", "trafficSource_referralPath", "trafficSource_isTrueDirect",
    "trafficSource_adwordsClickInfo_page", "trafficSource_adwordsClickInfo_slot", "trafficSource_adwordsClickInfo_gclId",
    "trafficSource_adwordsClickInfo_adNetworkType", "trafficSource_adwordsClickInfo_isVideoAd",
]


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the readable sessions of both splits and returns them."""
    cleaned = CL.clean_sessions(both_splits(spark, data_dir))
    return written(cleaned.select(*[c for c in CLEAN_COLUMNS if c in cleaned.columns]), "clean-sessions")


def assign_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous folds of train sessions in raw-row order."""
    rows, tasks = train_rows_in_order(spark, data_dir)
    return assign_folds_op(rows, [F.col(c).asc() for c in PLACE], k, tasks, keep=["sessionId", "date"])


PERMUTED_COLUMNS = ["totals_hits", "totals_pageviews", "visitNumber"]


def permute_columns(spark: SparkSession, data_dir: str, columns: list[str] = PERMUTED_COLUMNS,
                    seed: int = 1) -> DataFrame:
    """Train sessions with the named columns shuffled independently, reproducibly by seed."""
    keep = ["sessionId", "date", "totals_hits", "totals_pageviews", "visitNumber"]
    rows, tasks = train_rows_in_order(spark, data_dir, *keep, *columns)
    return permute_op(rows, columns, PLACE, seed, tasks, keep)


CORRELATION_COLUMNS = [
    "visitNumber", "visitStartTime", "totals_hits", "totals_pageviews", "totals_bounces", "totals_newVisits",
    "revenue", "device_isMobile", "trafficSource_isTrueDirect",
]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sessions(spark, data_dir, "train").withColumns({
        "revenue": revenue_or_zero(),
        "device_isMobile": F.col("device_isMobile").cast("int"),
        "trafficSource_isTrueDirect": F.col("trafficSource_isTrueDirect").cast("int"),
    })
    return CO.correlation_matrix(s, CORRELATION_COLUMNS)


SELECTED_CODED = ["device_browser", "device_deviceCategory", "device_operatingSystem", "geoNetwork_continent",
                  "geoNetwork_subContinent", "geoNetwork_city"]
SELECTED_COLUMNS = SELECTED_CODED + ["totals_pageviews", "totals_newVisits", "totals_hits", "revenue"]


def selected_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of ten columns, categories replaced by their shared dictionary codes."""
    train, test = sessions(spark, data_dir, "train"), sessions(spark, data_dir, "test")
    dictionary = EN.build_dictionary([train, test], SELECTED_CODED)
    coded = EN.encode(train, dictionary, SELECTED_CODED).withColumn("revenue", revenue_or_zero())
    return CO.correlation_matrix(coded, SELECTED_COLUMNS).select("col_a", "col_b", "corr")


# Reference SQL (DuckDB).
def _text_sql(c: str) -> str:
    if c.split(".")[-1] in ("trafficSource_isTrueDirect", "trafficSource_adwordsClickInfo_isVideoAd", "device_isMobile"):
        return f"coalesce(CASE WHEN {c} THEN 'True' WHEN NOT {c} THEN 'False' END, 'nan')"
    return f"coalesce(CAST({c} AS VARCHAR), 'nan')"


_BOTH = ("WITH " + valid_sessions_cte("sessions_train", "s") + ",\n" + valid_sessions_cte("sessions_test", "t")
         + ",\nss AS (SELECT 'train' AS split, * FROM s UNION ALL SELECT 'test' AS split, * FROM t)\n")


def _dictionary_sql(cols: list[str]) -> str:
    pairs = " UNION ".join(f"SELECT '{c}' AS column_name, {_text_sql(c)} AS value FROM ss" for c in cols)
    return (f"d AS (SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER)"
            f" AS code FROM ({pairs}))")


LABEL_DICTIONARY_SQL = _BOTH + ", " + _dictionary_sql(EN.DICTIONARY_COLUMNS) + " SELECT column_name, value, code FROM d"

TRAIN_TEST_DRIFT_SQL = _BOTH + ", c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_text_sql(c)} AS value, count_if(split = 'train') AS a, count_if(split = 'test') AS b FROM ss GROUP BY ALL"
    for c in EN.DICTIONARY_COLUMNS) + """), n AS (SELECT *, sum(a) OVER w AS na, sum(b) OVER w AS nb FROM c WINDOW w AS (PARTITION BY column_name))
SELECT column_name, CAST(count_if(a > 0) AS BIGINT) AS train_values, CAST(count_if(b > 0) AS BIGINT) AS test_values,
  CAST(count_if(a = 0) AS BIGINT) AS unseen_values, sum(CASE WHEN a = 0 THEN b ELSE 0 END) / max(nb) AS unseen_share,
  sum(abs(a / na - b / nb)) / 2 AS distribution_gap FROM n GROUP BY column_name"""

ASSIGN_FOLDS_SQL = (
    "WITH " + valid_sessions_cte("sessions_train", "s").replace(
        f"SELECT {', '.join(SCALAR_COLUMNS)},", f"SELECT {', '.join(SCALAR_COLUMNS)}, {', '.join(JSON_COLUMNS)},")
    + f""", i AS (SELECT sessionId, date, row_number() OVER (ORDER BY {', '.join(ROW_ORDER)}) - 1 AS row_index,
  count(*) OVER () AS n FROM s)
SELECT sessionId, date, row_index, CAST(CASE WHEN row_index < (n % 5) * (n // 5 + 1) THEN row_index // (n // 5 + 1)
  ELSE (n % 5) + (row_index - (n % 5) * (n // 5 + 1)) // (n // 5) END AS INTEGER) AS fold FROM i"""
)


def _corr_sql(source: str, cols: list[str], with_n: bool) -> str:
    parts = []
    for a in cols:
        for b in cols:
            n = f", CAST(regr_count({a}, {b}) AS BIGINT) AS n_pairs" if with_n else ""
            parts.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 "
                f"AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END"
                f" AS corr{n} FROM {source}"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = TRAIN + """, c AS (SELECT visitNumber, visitStartTime, totals_hits, totals_pageviews, totals_bounces,
  totals_newVisits, coalesce(totals_transactionRevenue, 0) AS revenue, CAST(device_isMobile AS INTEGER) AS device_isMobile,
  CAST(trafficSource_isTrueDirect AS INTEGER) AS trafficSource_isTrueDirect FROM s)
""" + _corr_sql("c", CORRELATION_COLUMNS, True)

_SEL_JOINS = " ".join(
    f"LEFT JOIN d AS d{i} ON d{i}.column_name = '{c}' AND d{i}.value = {_text_sql('s.' + c)}"
    for i, c in enumerate(SELECTED_CODED)
)
SELECTED_CORRELATIONS_SQL = _BOTH + ", " + _dictionary_sql(SELECTED_CODED) + f""",
c AS (SELECT {', '.join(f'd{i}.code AS {c}' for i, c in enumerate(SELECTED_CODED))}, s.totals_pageviews,
  s.totals_newVisits, s.totals_hits, coalesce(s.totals_transactionRevenue, 0) AS revenue FROM s {_SEL_JOINS})
""" + _corr_sql("c", SELECTED_COLUMNS, False)

_CLEAN_FILL = {
    "totals_pageviews": "coalesce(totals_pageviews, 0)", "totals_bounces": "coalesce(totals_bounces, 0)",
    "totals_newVisits": "coalesce(totals_newVisits, 0)",
    "trafficSource_adwordsClickInfo_page": "coalesce(trafficSource_adwordsClickInfo_page, 0)",
    "totals_transactionRevenue": "CASE WHEN split = 'train' THEN coalesce(totals_transactionRevenue, 0) ELSE totals_transactionRevenue END",
}
for _c in CL.NA_FILLED:
    _t = _text_sql(_c).replace("'nan'", "'N/A'")
    _CLEAN_FILL[_c] = _t
CLEAN_SESSIONS_SQL = _BOTH + "SELECT " + ", ".join(
    f"{_CLEAN_FILL[c]} AS {c}" if c in _CLEAN_FILL else c for c in CLEAN_COLUMNS
) + " FROM ss"

_ENC_JOINS = " ".join(
    f"LEFT JOIN d AS d{i} ON d{i}.column_name = '{c}' AND d{i}.value = {_text_sql('ss.' + c)}"
    for i, c in enumerate(EN.DICTIONARY_COLUMNS)
)
_ENC_SELECT = []
for _c in ENCODED_COLUMNS:
    if _c in EN.DICTIONARY_COLUMNS:
        _ENC_SELECT.append(f"d{EN.DICTIONARY_COLUMNS.index(_c)}.code AS {_c}")
    elif _c == "totals_transactionRevenue":
        _ENC_SELECT.append("CASE WHEN ss.split = 'train' THEN coalesce(ss.totals_transactionRevenue, 0) "
                           "ELSE ss.totals_transactionRevenue END AS totals_transactionRevenue")
    else:
        _ENC_SELECT.append(f"ss.{_c}")
ENCODE_SESSIONS_SQL = _BOTH + ", " + _dictionary_sql(EN.DICTIONARY_COLUMNS) + " SELECT " + ", ".join(_ENC_SELECT) + " FROM ss " + _ENC_JOINS
