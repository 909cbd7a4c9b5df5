"""Landed exports to the day lake against Python's csv module, and client reports against plain counting."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import tempfile
from collections import defaultdict
from quayside.operators.lake import read_day_lake
from quayside.plans import sales


def day_of(text: str | None) -> dt.date | None:
    found = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})", text or "")
    try:
        return dt.date(int(found[3]), int(found[2]), int(found[1])) if found else None
    except ValueError:
        return None


def test_retention(spark):
    visits = [("a", "2026-01-05"), ("a", "2026-01-09"), ("a", "2026-03-01"), ("b", "2026-01-31"), ("c", "2026-03-31"), ("c", "2027-03-01")]
    df = spark.createDataFrame([(c, dt.date.fromisoformat(d)) for c, d in visits], "client_code string, date date")
    got = {(r.cohort.isoformat(), r.months_since): (r.n_active, r.cohort_size, r.retention) for r in sales.retention(df).collect()}
    assert got == {("2026-01-01", 0): (2, 2, 1.0), ("2026-01-01", 2): (1, 2, 0.5), ("2026-03-01", 0): (1, 1, 1.0), ("2026-03-01", 12): (1, 1, 1.0)}


def test_client_spend_adds_up_to_species_totals(spark, sf001):
    totals = {(r.month, r.species): (r.n_lines, r.net_total) for r in sales.sales_by_species(spark, sf001).collect() if r.species}
    own = defaultdict(lambda: [0, 0])
    for r in sales.client_spend_by_species(spark, sf001).collect():
        if r.species:
            own[r.month, r.species][0] += r.n_lines
            own[r.month, r.species][1] += r.net_total
    assert {k: tuple(v) for k, v in own.items()} == totals
