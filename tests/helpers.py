import json
import math

from visitlens.schemas import SESSIONS_RAW


def rows_equal(a, b, digits=6):
    def norm(rows):
        out = []
        for r in rows:
            t = []
            for x in r:
                if isinstance(x, float):
                    x = None if math.isnan(x) else round(x, digits)
                t.append(x)
            out.append(tuple(t))
        return sorted(out, key=repr)
    return norm(a) == norm(b)


def visit_row(visitor="007", visit_id=100, number=1, start=1754009866, date=20250801, channel="Direct",
              device=None, geo=None, totals=None, traffic=None):
    """A raw visit row with JSON cells built from dicts (values made up for tests)."""
    device = device if device is not None else {"browser": "B", "deviceCategory": "desktop", "isMobile": False}
    geo = geo if geo is not None else {"country": "C", "continent": "K", "subContinent": "S"}
    totals = totals if totals is not None else {"visits": "1", "hits": "1"}
    traffic = traffic if traffic is not None else {"source": "s", "medium": "m", "adwordsClickInfo": {}}

    def text(v):
        return v if isinstance(v, str) else json.dumps(v)

    return (visitor, f"{visitor}_{visit_id}", visit_id, number, start, date, channel, "unengaged",
            text(device), text(geo), text(totals), text(traffic))


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, SESSIONS_RAW)
