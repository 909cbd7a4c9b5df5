"""One run over made-up deliveries: what is published, what leaves the folder, and what a crash leaves behind."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from quayside.operators import lake
from quayside.plans import clinic_run
from quayside.plans.clinic_run import load_landed_exports, table_schema

FILES = {
    "20260105060000000000-1/Vendas_jan.csv": "Código;Data e hora;Líquido\r\n7;02/01/2026 10:00;1,00\r\n8;03/01/2026 10:00;2,00\r\n;03/01/2026 11:00;3,00\r\n",
    "20260112060000000000-10/Vendas_é%20b.csv": "Líquido;Código;Data e hora\n5,00;7;04/01/2026 10:00\n6,00;9;\n;8;30/02/2026 10:00\n4,00;;03/01/2026 11:00\n",
    "20260112060000000000-2/Vendas_long.csv": "Código;Data e hora\n1;01/01/2026 10:00;x\n",
    "20260112070000000000-3/Vendas_empty.csv": "",
    "20260105070000000000-4/Animais_e_Clientes_1.csv": "Cliente/Código;Nome\n000000001;Ana\n000000002;Rui\n",
    "20260106070000000000-5/Animais_e_Clientes_2.csv": "Cliente/Código;Nome\n000000003;Eva\n",
    "20260107070000000000-6/Animais_e_Clientes_3.csv": "Cliente/Código;Nome\n",
    "20260107070000000000-7/notes.txt": "Vendas_",
}


def landing_folder(files: dict[str, str]) -> str:
    landing = tempfile.mkdtemp(prefix="landing-")
    for name, text in files.items():
        Path(landing, name).parent.mkdir()
        Path(landing, name).write_bytes(text.encode())
    return landing


def tables(spark, root: str) -> tuple[list, list]:
    sales = lake.read_day_lake(spark, f"{root}/sales", table_schema("sales")).collect()
    clients = clinic_run.read_canonical(spark, f"{root}/clients", table_schema("clients")).collect()
    return (sorted((r.date.day, r.Codigo or "", r.Liquido) for r in sales), sorted((r.Cliente_Codigo, r.Nome) for r in clients))


PUBLISHED = ([(3, "", "3,00"), (3, "", "4,00"), (4, "7", "5,00")], [("000000003", "Eva")])
OUTCOMES = {1: ("sales", "loaded", 3, 1, True), 10: ("sales", "loaded", 4, 2, True), 2: ("sales", "rejected", 0, 0, False), 3: ("sales", "loaded", 0, 0, True),
            4: ("clients", "loaded", 2, 0, True), 5: ("clients", "loaded", 1, 1, True), 6: ("clients", "loaded", 0, 0, True), 7: (None, "ignored", 0, 0, False)}


def outcomes(report) -> dict:
    return {r.file_id: (r.dataset, r.outcome, r.n_rows, r.n_published, r.removed) for r in report.collect()}


def remaining(landing: str) -> set[str]:
    return {str(p.relative_to(landing)) for p in Path(landing).rglob("*") if p.is_file() and not p.name.startswith(".")}


def test_a_run_and_its_repetition(spark):
    landing, root = landing_folder(FILES), tempfile.mkdtemp(prefix="clinic-")
    assert outcomes(load_landed_exports(spark, landing, root)) == OUTCOMES
    assert tables(spark, root) == PUBLISHED
    left = {name for name in FILES if "long" in name or "notes" in name}
    assert remaining(landing) == left and remaining(f"{landing}-loaded") == set(FILES) - left
    assert not list(Path(root, "work").iterdir())
    files = {p: p.stat().st_mtime_ns for name in ("sales", "clients") for p in Path(root, name).rglob("*")}
    assert outcomes(load_landed_exports(spark, landing, root)) == {k: v for k, v in OUTCOMES.items() if not v[4]}
    assert {p: p.stat().st_mtime_ns for name in ("sales", "clients") for p in Path(root, name).rglob("*")} == files


def test_files_one_run_at_a_time_in_any_order(spark):
    root = tempfile.mkdtemp(prefix="clinic-")
    for name in ("20260112060000000000-10/Vendas_é%20b.csv", "20260106070000000000-5/Animais_e_Clientes_2.csv",
                 "20260105060000000000-1/Vendas_jan.csv", "20260105070000000000-4/Animais_e_Clientes_1.csv"):
        load_landed_exports(spark, landing_folder({name: FILES[name]}), root)
    assert tables(spark, root) == PUBLISHED


@pytest.mark.parametrize("step", ["publish_days", "publish_clients", "move_files"])
def test_a_crash_loses_and_repeats_nothing(spark, monkeypatch, step):
    landing, root = landing_folder(FILES), tempfile.mkdtemp(prefix="clinic-")
    real = getattr(clinic_run, step)

    def crash(*args):
        if step != "move_files":
            real(*args)
        raise OSError("cluster lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(clinic_run, step, crash)
        load_landed_exports(spark, landing, root)
    assert remaining(landing) == set(FILES)
    assert outcomes(load_landed_exports(spark, landing, root)) == OUTCOMES
    assert tables(spark, root) == PUBLISHED
    assert len(remaining(landing)) == 2
