"""Explicit schemas of the raw tables and of the four JSON cells.

Every JSON leaf is read as text: a quoted number, a bare number and a JSON
boolean all arrive as their text, and the typed columns are derived from that
text, so a cell whose values have an unexpected type still parses.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()

#: The raw visit table: one row per visit, with four JSON text cells.
SESSIONS_RAW = T.StructType(
    [
        T.StructField("fullVisitorId", S),
        T.StructField("sessionId", S),
        T.StructField("visitId", L),
        T.StructField("visitNumber", L),
        T.StructField("visitStartTime", L),
        T.StructField("date", I),
        T.StructField("channelGrouping", S),
        T.StructField("socialEngagementType", S),
        T.StructField("device", S),
        T.StructField("geoNetwork", S),
        T.StructField("totals", S),
        T.StructField("trafficSource", S),
    ]
)

SCALAR_COLUMNS = [f.name for f in SESSIONS_RAW.fields[:8]]
JSON_COLUMNS = ["device", "geoNetwork", "totals", "trafficSource"]

#: The external export as delivered: every measure is formatted text.
EXPORT_RAW = T.StructType(
    [
        T.StructField("client_id", S),
        T.StructField("sessions", S),
        T.StructField("avg_session_duration", S),
        T.StructField("bounce_rate", S),
        T.StructField("revenue", S),
        T.StructField("transactions", S),
        T.StructField("goal_conversion_rate", S),
    ]
)



def _text_struct(names: list[str]) -> T.StructType:
    return T.StructType([T.StructField(n, S) for n in names])


# Leaves of each JSON cell that the flat sessions table keeps, in output order.
DEVICE_LEAVES = ["browser", "operatingSystem", "deviceCategory", "isMobile", "language"]
GEO_LEAVES = ["continent", "subContinent", "country", "region", "metro", "city", "networkDomain"]
TOTALS_LEAVES = ["visits", "hits", "pageviews", "bounces", "newVisits", "transactionRevenue"]
TRAFFIC_LEAVES = [
    "campaign", "source", "medium", "keyword", "adContent", "referralPath", "isTrueDirect", "campaignCode",
]
ADWORDS_LEAVES = ["page", "slot", "gclId", "adNetworkType", "isVideoAd", "criteriaParameters"]


def cell_schema(cell: str) -> T.StructType:
    """Parse schema of one JSON cell; the nested ad click stays text at first, as it
    may be something else than an object."""
    if cell == "device":
        fields = _text_struct(DEVICE_LEAVES).fields
    elif cell == "geoNetwork":
        fields = _text_struct(GEO_LEAVES).fields
    elif cell == "totals":
        fields = _text_struct(TOTALS_LEAVES).fields
    elif cell == "trafficSource":
        fields = _text_struct(TRAFFIC_LEAVES).fields + [
            T.StructField("adwordsClickInfo", S)
        ]
    else:
        raise ValueError(cell)
    return T.StructType(list(fields))


# Typed leaves: everything else is text.
INTEGER_LEAVES = {f"totals_{n}" for n in TOTALS_LEAVES} | {"trafficSource_adwordsClickInfo_page"}
BOOLEAN_LEAVES = {"device_isMobile", "trafficSource_isTrueDirect", "trafficSource_adwordsClickInfo_isVideoAd"}


def leaf_paths() -> list[tuple[str, list[str]]]:
    """(flat name, path inside the parsed cell) for every kept leaf, in output order."""
    out: list[tuple[str, list[str]]] = []
    out += [(f"device_{n}", ["device", n]) for n in DEVICE_LEAVES]
    out += [(f"geoNetwork_{n}", ["geoNetwork", n]) for n in GEO_LEAVES]
    out += [(f"totals_{n}", ["totals", n]) for n in TOTALS_LEAVES]
    out += [(f"trafficSource_{n}", ["trafficSource", n]) for n in TRAFFIC_LEAVES]
    out += [(f"trafficSource_adwordsClickInfo_{n}", ["trafficSource", "adwordsClickInfo", n]) for n in ADWORDS_LEAVES]
    return out


FLAT_COLUMNS = SCALAR_COLUMNS + [name for name, _ in leaf_paths()]


def flat_type(name: str) -> T.DataType:
    if name in INTEGER_LEAVES:
        return L
    if name in BOOLEAN_LEAVES:
        return T.BooleanType()
    for f in SESSIONS_RAW.fields:
        if f.name == name:
            return f.dataType
    return S
