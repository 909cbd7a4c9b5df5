"""Erasing clients, comparing a lake's days, typed sales with their clients' places, and recalls, on made-up rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal
from pathlib import Path
from quayside.operators import lake
from quayside.plans import sales_facts
from quayside.plans.sales import lake_rows

COLUMNS = "source_file string, extracted_at timestamp_ntz, Codigo string, Dataehora string, Cliente_Tutor string, Cliente string, Animal string, TipodoItem string, " \
          "Item string, Quantidade string, Bruto string, Desconto string, Liquido string, ChaveNFe string, Situacao string, Observacao string"
RUNS = [dt.datetime(2026, 1, d) for d in (5, 12)]


def sale(run: int, code: str, day: int, client: str | None, item: str = "Banho", animal: str | None = "Rex", status: str | None = "Finalizada", kind: str = "Vacina"):
    return (f"run{run}", RUNS[run], code, f"{day:02d}/01/2026 10:00", client, "Ana", animal, kind, item, "1", "10,00", "x", "1.234,50", "55", status, "note")


SALES = [sale(0, "1", 1, "7"), sale(0, "1", 1, "7"), sale(0, "2", 1, "000000008"), sale(0, "3", 2, "000000008"), sale(0, "4", 3, "000000007"),
         sale(0, "5", 3, None), sale(1, "4", 4, "000000007"), sale(1, "6", 4, "N/A")]


def test_due_vaccinations(spark):
    rows = [sale(0, "1", 1, "7", "V10", " rex "), sale(0, "2", 5, "000000007", "V10", "REX"), sale(0, "3", 20, "7", "V8"), sale(0, "4", 9, "7", "V4", status="Cancelada"),
            sale(0, "5", 9, "1", "V4"), sale(0, "6", 9, "8", "V4", None), sale(0, "7", 9, "8", "V4", status=None, kind=" VACINA"), sale(0, "8", 9, "8", "Bath", kind="Banho")]
    got = sales_facts.due_vaccinations(lake_rows(spark.createDataFrame(rows, COLUMNS)), "2026-01-19", 10).collect()
    assert sorted(map(tuple, got)) == [("000000007", "rex", "V10", dt.date(2026, 1, 5), dt.date(2026, 1, 15)), ("000000008", "rex", "V4", dt.date(2026, 1, 9), dt.date(2026, 1, 19))]


def test_load_audit_against_a_replay(spark, sf001):
    from quayside.plans.weather import weather_load_audit
    cities, days = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("weather_cities", "weather_days"))
    monday, week = lambda d: d - dt.timedelta(d.weekday()), dt.timedelta(7)
    answers = {(r.city, dt.date.fromisoformat(r.semana), r.fetched_at) for r in days}
    seen, expected, load = set(), set(), dt.date(2025, 1, 13)
    while load <= dt.date(2027, 1, 4):
        now = {}
        for city, semana, at in answers:
            if monday(at.date()) == load:
                now[city, semana] = max(at, now.get((city, semana), at))
        asked = set(now)
        for c in cities:
            first = max(dt.date(2025, 1, 1), c.added_on)
            semana = monday(first + dt.timedelta(6))
            while c.active and semana + week <= load:
                if (c.city, semana) not in seen:
                    asked.add((c.city, semana))
                semana += week
        for key in asked:
            expected.add((load, *key, "missing" if key not in now else "replaced" if key in seen else "published", now.get(key)))
        seen |= set(now)
        load += week
    got = weather_load_audit(spark, sf001).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert {r.status for r in got} == {"missing", "published", "replaced"}


def corrections() -> list[tuple]:
    """Sales of three made-up extractions, some of which move, change, are cancelled or lose their day."""
    run = lambda k, *row, **more: ("run" + str(k), dt.datetime(2026, 2, 1 + k), *sale(0, *row, **more)[2:])
    moved = lambda row, when, amount="1.234,50": tuple(when if i == 3 else amount if i == 12 else v for i, v in enumerate(row))
    return [run(0, "1", 1, "7"), run(0, "1", 1, "7"), run(1, "1", 2, "7"), run(0, "2", 3, "7"), run(1, "2", 3, "7", status="Cancelada"), run(1, "3", 4, "7"),
            run(2, "4", 5, "7"), run(1, "4", 6, "7"), moved(run(0, "5", 1, "7"), "28/02/2026 9:00"), moved(run(1, "5", 1, "7"), None), run(2, "5", 7, "7"),
            run(0, "6", 8, "7"), moved(run(1, "6", 8, "7"), "08/01/2026 10:00", "N/A"), run(0, "7", 9, "7"), run(2, "7", 9, "7"), moved(run(0, "8", 9, "7"), None), run(1, "8", 10, "7")]


def test_restatements_against_every_lake_known(spark):
    from quayside.plans.sales import restatements
    sales, expected, last = spark.createDataFrame(corrections(), COLUMNS), set(), {}
    for k in range(3):
        now = {}
        for r in lake_rows(sales.where(f"source_file <= 'run{k}'")).where("Situacao <> 'Cancelada'").collect():
            codes, net = now.get(r.date.replace(day=1), (set(), Decimal(0)))
            now[r.date.replace(day=1)] = (codes | {r.Codigo}, net + (Decimal(r.Liquido.replace(".", "").replace(",", ".")) if r.Liquido else 0))
        now = {month: (len(codes), net) for month, (codes, net) in now.items()}
        for month in now | last:
            new, old = now.get(month, (0, Decimal(0))), last.get(month, (0, Decimal(0)))
            if new != old:
                expected.add((month, dt.datetime(2026, 2, 1 + k), *new, new[1] - old[1]))
        last = now
    assert {tuple(r) for r in restatements(sales).collect()} == expected and len(expected) == 5


def test_items_of_one_visit(spark):
    visits = [("7", 1, [" Banho", "BANHO ", "Tosa", "Ração"]), ("000000007", 2, ["banho", "tosa"]), ("8", 1, ["banho", None, ""]), ("1", 1, ["tosa", "banho"]), (None, 1, ["tosa", "x"])]
    rows = [sale(0, str(n), day, client, item) for n, (client, day, items) in enumerate(visits) for item in items] + [sale(0, "9", 1, "8", "tosa", status="Cancelada")]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in sales_facts.bought_together(lake_rows(spark.createDataFrame(rows, COLUMNS))).collect()}
    assert got == {("banho", "tosa"): (2, 3, 2, 2 * 3 / 6), ("banho", "ração"): (1, 3, 1, 1.0), ("ração", "tosa"): (1, 1, 2, 1.5)}


def test_only_few_rows_are_sent_to_every_task(spark):
    codes = spark.range(3)
    hinted = lambda most: "strategy=broadcast" in lake.few_sent(codes, most)._jdf.queryExecution().analyzed().toString()
    assert (hinted(3), hinted(2)) == (True, False)
