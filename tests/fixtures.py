"""Small made-up inputs shared by the tests."""

from __future__ import annotations

import datetime as dt

from pnlscope.schema import MESSAGE_SCHEMA

T0 = dt.datetime(2018, 1, 15, 12, 0, 0)

# Made-up topic records: a second business date (4), a conflicting resend of
# offset 2 (6), an override (7), an override to zero (8), a what-if row with
# no base row (9) and a wrongly cased tag (10).
GOLDEN_VALUES = [
    "2018-01-15,D1,SWAP,PORTF_001,1,100.5,BASE",
    "2018-01-15,D1,SWAP,PORTF_001,2,-40.25,BASE",
    "2018-01-15,D2,BOND,PORTF_003,1,10.0,BASE",
    "2018-01-15,D3,SWAP,PORTF_003,1,20.0,BASE",
    "2018-01-16,D3,SWAP,PORTF_003,1,5.0,BASE",
    "2018-01-15,D3,SWAP,PORTF_003,2,-8.0,BASE",
    "2018-01-15,D2,BOND,PORTF_003,1,999.0,BASE",
    "2018-01-15,D2,BOND,PORTF_003,1,12.5,WHATIF",
    "2018-01-15,D1,SWAP,PORTF_001,2,0.0,WHATIF",
    "2018-01-15,D9,FX,PORTF_003,1,77.0,WHATIF",
    "2018-01-15,D4,BOND,PORTF_001,1,1000.0,base",
]

# Made-up drill-down requests with their expected (dim_1, scenario_id, dim_1_pnl).
GOLDEN_REQUESTS = [
    (101, "scenarioId = 2 AND pnl < 0", "concat(prodId, '/', dealId)", False,
     {("SWAP/D1", 2, -40.25), ("SWAP/D3", 2, -8.0)}),
    (102, "prodId='SWAP' OR prodId='BOND'", "portFolioId", False,
     {("PORTF_001", 1, 100.5), ("PORTF_001", 2, -40.25), ("PORTF_003", 1, 35.0),
      ("PORTF_003", 2, -8.0)}),
    (103, "pnl > 15", "substr(busDate,1,7)", False, {("2018-01", 1, 120.5)}),
    (104, "dealId='D1'", "scenarioId", False, {("1", 1, 100.5), ("2", 2, -40.25)}),
    (105, "portFolioId='NONE'", "prodId", False, set()),
    (106, "true", "dealId", True, None),
    (107, "true", "dealId", None, None),
    (108, "nosuch = 1", "dealId", False, None),
]


def messages_df(spark, values, partition=0, start=T0, step_s=1, keys=None):
    rows = []
    for i, v in enumerate(values):
        key = (keys[i] if keys else (v.split(",")[1] if v and "," in v else None))
        rows.append((
            None if key is None else key.encode(),
            None if v is None else v.encode(),
            "pnl", partition, i, start + dt.timedelta(seconds=i * step_s), 0,
        ))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def requests_df(spark, requests=GOLDEN_REQUESTS):
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3]) for r in requests],
        "drilldown_request_id bigint, filter_condition string, drilldown_dim string, "
        "processed boolean")
