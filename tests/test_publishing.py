"""Weekly weather loads that follow each other, and compaction of a large day.

All rows and responses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

from quayside.operators import publish
from quayside.operators.lake import read_day_lake, write_canonical
from quayside.plans.weather import FEED_COLUMNS, refetch_weeks, weekly_load
from quayside.sources.csv import read_plain

MONDAYS = [dt.date(2026, 1, 5), dt.date(2026, 1, 12)]


def _respond(folder: Path, monday: dt.date, temp: int) -> None:
    values = {"name": "São Paulo", "datetime": monday.isoformat(), "temp": temp, "tempmin": temp - 1, "tempmax": temp + 1}
    lines = [",".join(FEED_COLUMNS), ",".join(str(values.get(c, "")) for c in FEED_COLUMNS)]
    (folder / f"{monday}.csv").write_text("\n".join(lines) + "\n")


def test_each_load_replaces_only_the_weeks_it_fetched(spark):
    feed, root = Path(tempfile.mkdtemp(prefix="feed-")), tempfile.mkdtemp(prefix="weather-")
    cities = spark.createDataFrame([("São Paulo", True, dt.date(2026, 1, 1))], "city string, active boolean, added_on date")
    template = f"file://{feed}/{{start}}.csv"
    files = lambda: {p.parent.name: (p.name, p.stat().st_mtime_ns) for p in Path(root, "lake").rglob("part-*")}

    def load(as_of, refetch=None):
        out = weekly_load(spark, cities, template, root, "2026-01-01", as_of, refetch=refetch)
        return {r.semana: r.temp_avg for r in out.collect()}

    _respond(feed, MONDAYS[0], 20)
    assert load("2026-01-12") == {MONDAYS[0]: 20.0}
    first = files()
    _respond(feed, MONDAYS[0], 25)
    _respond(feed, MONDAYS[1], 30)
    assert load("2026-01-19") == {MONDAYS[0]: 20.0, MONDAYS[1]: 30.0}
    second = files()
    assert len(second) == 2 and first.items() <= second.items()
    again = spark.createDataFrame([("São Paulo", MONDAYS[0])], "city string, semana date")
    assert load("2026-01-19", again) == {MONDAYS[0]: 25.0, MONDAYS[1]: 30.0}
    third = files()
    assert {week for week in third if third[week] != second[week]} == {"semana=2026-01-05"}
    assert load("2026-01-19") == {MONDAYS[0]: 25.0, MONDAYS[1]: 30.0}
    assert files() == third


def test_a_large_day_is_parted(spark):
    """25 rows on one day, some repeated, and 3 on another, in files of 10 rows at most."""
    path = tempfile.mkdtemp(prefix="lake-") + "/lake"
    days = [dt.date(2026, 1, 1)] * 25 + [dt.date(2026, 1, 2)] * 3
    df = spark.createDataFrame([(str(k // 2), day) for k, day in enumerate(days)], "x string, date date")
    write_canonical(df.repartition(7), path, partition_by=["date"])
    publish.compact_day_lake(spark, read_day_lake(spark, path, df.schema), path, path + "-staging", max_rows=10)
    back = read_day_lake(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    count = lambda day: len(list(Path(path, f"date={day}").glob("part-*.csv")))
    assert (count("2026-01-01"), count("2026-01-02")) == (3, 1)
    assert list(Path(path + "-staging").iterdir()) == []  # no second copy of the lake stays


def test_first_load_without_any_response(spark):
    feed, root = Path(tempfile.mkdtemp(prefix="feed-")), tempfile.mkdtemp(prefix="weather-")
    cities = spark.createDataFrame([("007", True, dt.date(2026, 1, 1))], "city string, active boolean, added_on date")
    load = lambda: weekly_load(spark, cities, f"file://{feed}/{{start}}.csv", root, "2026-01-01", "2026-01-12").collect()
    assert load() == []
    _respond(feed, MONDAYS[0], 20)
    assert [(r.city, r.temp_avg) for r in load()] == [("007", 20.0)]


def test_refetching_chosen_weeks(spark):
    """The first week's new response lacks a day, the second has none, and the third isn't asked for."""
    feed, path = Path(tempfile.mkdtemp(prefix="feed-")), tempfile.mkdtemp(prefix="weather-") + "/lake"
    weeks = [*MONDAYS, dt.date(2026, 1, 19)]
    rows = [("12", m.isoformat(), (m + dt.timedelta(d)).isoformat(), "old") for m in weeks for d in (0, 1)]
    publish.publish_key_week_orc(spark.createDataFrame(rows, "city string, semana string, datetime string, temp string"), path)
    for monday in (weeks[0], weeks[2]):
        (feed / f"{monday}.csv").write_text(f"datetime,temp\n{monday},new\n")
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(path).rglob("part-*") if "2026-01-05" not in str(p)}
    before = files()
    for _ in range(2):
        table = refetch_weeks(spark, path, f"file://{feed}/{{start}}.csv", tempfile.mkdtemp(prefix="landing-"), "2026-01-05", "2026-01-12")
        assert sorted((r.city, r.semana, r.datetime, r.temp) for r in table.collect()) == [
            ("12", weeks[0], "2026-01-05", "new"), *(("12", dt.date.fromisoformat(m), day, "old") for _, m, day, _ in rows[2:])]
    assert files() == before


def test_small_partitions_keep_one_file_each(spark):
    """Made-up keys that folder names can't hold as they are; a key published again keeps its file's name."""
    path = tempfile.mkdtemp(prefix="weather-") + "/lake"
    keys = ["São Paulo", "a/b=c%20", "x:[y]", "007", None]
    publishing = lambda some, temp: publish.publish_key_week_orc(spark.createDataFrame(
        [(k, "2026-01-05", str(d), temp) for k in some for d in range(3)], "city string, semana string, day string, temp string"), path)
    files = lambda: sorted(str(p) for p in Path(path).rglob("part-*"))
    publishing(keys, "old")
    first = files()
    publishing(keys[:2], "new")
    assert files() == first and len(first) == len(keys)
    back = publish.read_key_week_orc(spark, path, columns=["day", "temp"]).collect()
    assert {(r.city, r.semana, r.day, r.temp) for r in back} == {
        (k, MONDAYS[0], str(d), "new" if k in keys[:2] else "old") for k in keys for d in range(3)} and len(back) == 15


def test_small_csv_reads_back_as_written(spark):
    path = tempfile.mkdtemp(prefix="weather-") + "/rows"
    rows = [("a", " x ", 'says "no"', None), ("a", "1,5", "two\nlines", "é"), ("b", "y", "", "z")]
    df = spark.createDataFrame(rows, "city string, p string, q string, r string")
    publish.write_small_csv(df, path, ["city"])
    back = read_plain(spark, path, df.select("p", "q", "r", "city").schema).select(df.columns)
    assert sorted(back.collect(), key=str) == sorted(df.replace("", None).collect(), key=str)
