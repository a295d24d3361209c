"""Small raw filing tables built by the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from permitflow.sources.schemas import RAW_FILINGS_SCHEMA, RAW_TEXT_COLUMNS


def raw_row(**kw) -> tuple:
    base = {
        "job_s1_no": "1",
        "job_no": "100000001",
        "job_type": "NB",
        "job_status": "H",
        "job_status_descrp": "STATUS H",
        "borough": "QUEENS",
        "house_no": "37-11",
        "street_name": "STREET 7",
        "block": "00012",
        "lot": "00003",
        "latitude": "40.712345",
        "longitude": "-73.912345",
        "pre_filing_date": "01/01/2020",
        "latest_action_date": "06/30/2020",
        "approved": None,
        "initial_cost": "$125000.00",
        "building_type": "OTHERS",
        "existing_occupancy": "RES",
        "proposed_occupancy": "R-2",
        "dobrundate": "08/02/2001",
        "load_timestamp": dt.datetime(2001, 8, 2),
    }
    unknown = set(kw) - set(base)
    assert not unknown, unknown
    base.update(kw)
    return tuple(base[c] for c in RAW_TEXT_COLUMNS) + (base["load_timestamp"],)


def raw_frame(spark, rows):
    return spark.createDataFrame(list(rows), RAW_FILINGS_SCHEMA)
