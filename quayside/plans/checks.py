"""Checks, freshness, the documentation profile and SQL models over the clinic tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import quality
from quayside.operators.models import Model, materialize
from quayside.workspace import load_table, new_work_dir

log = logging.getLogger(__name__)

# Item types the sales export may carry, exactly as typed.
ACCEPTED_ITEM_TYPES = ["Serviço", "Produto", "Consulta", "Vacina", "Exame", "Fisioterapia",
                       "Banho e Tosa", "Internação", "Cirurgia"]

PROFILED_TABLES = ["sale_export", "patient_export", "payable_export", "weather_cities",
                   "weather_days", "landed_files"]

# Where each source records when its rows were loaded.
LOADED_AT = {"sale_export": "extracted_at", "patient_export": "extracted_at",
             "payable_export": "extracted_at", "weather_days": "fetched_at",
             "landed_files": "landed_at"}


def check_accepted_values(spark: SparkSession, tables_dir: str, table: str = "sale_export",
                          column: str = "TipodoItem",
                          values: Sequence[str] = tuple(ACCEPTED_ITEM_TYPES)) -> DataFrame:
    """Distinct values outside the accepted list (exact comparison) with their row counts."""
    return quality.accepted_values(load_table(spark, tables_dir, table), column, values)


def check_unique(spark: SparkSession, tables_dir: str, table: str = "weather_days",
                 keys: Sequence[str] = ("city", "datetime")) -> DataFrame:
    """Key values held by more than one row."""
    return quality.unique(load_table(spark, tables_dir, table), list(keys))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sale client codes with no client in any snapshot (exact text comparison)."""
    return quality.relationships(load_table(spark, tables_dir, "sale_export"), "Cliente_Tutor",
                                 load_table(spark, tables_dir, "patient_export"),
                                 "Cliente_Codigo")


def clinic_checks(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    def t(name: str) -> DataFrame:
        return load_table(spark, tables_dir, name)

    return {
        "not_null_payable_data": quality.not_null(t("payable_export"), "Data",
                                                  ["source_file", "extracted_at", "Nodoc"]),
        "unique_weather_city_day": quality.unique(t("weather_days"), ["city", "datetime"]),
        "accepted_item_type": quality.accepted_values(t("sale_export"), "TipodoItem",
                                                      ACCEPTED_ITEM_TYPES),
        "sales_client_exists": quality.relationships(t("sale_export"), "Cliente_Tutor",
                                                     t("patient_export"), "Cliente_Codigo"),
        "unique_city": quality.unique(t("weather_cities"), ["city"]),
    }


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the data checks, write the report, and return it.  ``run_gate`` raises instead when
    a check fails, which is how a pipeline stops before its models."""
    path = new_work_dir(spark, "quality") + "/report"
    try:
        return quality.gate(quality.failure_report(spark, clinic_checks(spark, tables_dir)), path)
    except quality.QualityGateFailed as failed:
        log.warning("%s", failed)
        return spark.read.parquet(failed.report_path)


def run_gate(spark: SparkSession, tables_dir: str, report_path: str) -> DataFrame:
    return quality.gate(quality.failure_report(spark, clinic_checks(spark, tables_dir)),
                        report_path)


def source_freshness(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-08 00:00:00",
                     warn_after_days: float = 8, error_after_days: float = 15) -> DataFrame:
    """Age in hours of each source's newest row, with pass/warn/error status."""
    sources = {name: (load_table(spark, tables_dir, name), col) for name, col in LOADED_AT.items()}
    return quality.freshness(sources, as_of, warn_after_days * 24, error_after_days * 24)


def table_catalog(spark: SparkSession, tables_dir: str,
                  tables: Sequence[str] = tuple(PROFILED_TABLES)) -> DataFrame:
    """Column position, type, row count and null count of every column of every table."""
    parts = [quality.profile(name, load_table(spark, tables_dir, name)) for name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# A small model chain over the clinic sources: a staging view, then tables built on it.
CLINIC_MODELS = [
    Model("stg_sales", "view", """
        SELECT Codigo, extracted_at, Cliente_Tutor, Situacao,
               to_date(try_to_timestamp(Dataehora, 'd/M/yyyy H:m')) AS sale_day,
               CASE WHEN Liquido RLIKE '^-?([0-9]+|[0-9]{1,3}([.][0-9]{3})+)(,[0-9]{1,2})?$'
                    THEN try_cast(replace(replace(Liquido, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS net
        FROM sale_export"""),
    Model("sales_latest", "table", """
        SELECT s.* FROM stg_sales s
        JOIN (SELECT Codigo, max(extracted_at) AS latest FROM stg_sales GROUP BY Codigo) m
          ON s.Codigo = m.Codigo AND s.extracted_at = m.latest"""),
    Model("sales_by_day", "table", """
        SELECT sale_day, count(DISTINCT Codigo) AS n_sales,
               CAST(coalesce(sum(net), 0) AS DECIMAL(18,2)) AS net_total
        FROM sales_latest
        WHERE sale_day IS NOT NULL AND NOT (Situacao <=> 'Cancelada')
        GROUP BY sale_day"""),
    Model("payables_open", "view", """
        SELECT Nodoc, Fornecedor, Categoria, Situacao, Vencimento, Valor FROM payable_export
        WHERE Situacao IN ('Em aberto', 'Vencido')"""),
    Model("weather_summary", "table", """
        SELECT city, to_date(semana) AS semana, count(DISTINCT datetime) AS n_days,
               min(try_cast(tempmin AS DOUBLE)) AS tempmin_min,
               avg(try_cast(temp AS DOUBLE)) AS temp_avg,
               max(try_cast(tempmax AS DOUBLE)) AS tempmax_max
        FROM weather_days JOIN (SELECT city, semana, max(fetched_at) AS fetched_at FROM weather_days GROUP BY city, semana)
          USING (city, semana, fetched_at)
        GROUP BY city, to_date(semana)"""),
]


def register_sources(spark: SparkSession, tables_dir: str,
                     names: Sequence[str] = ("sale_export", "patient_export", "payable_export",
                                             "weather_days", "weather_cities")) -> None:
    for name in names:
        load_table(spark, tables_dir, name).createOrReplaceTempView(name)


def materialize_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clinic model chain in order and return the summary of what was built:
    ``(model, kind, position, n_rows)``."""
    register_sources(spark, tables_dir)
    built = materialize(spark, CLINIC_MODELS, new_work_dir(spark, "models"))
    return built


def clinic_checks_and_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness, data tests, documentation profile and models, in that order, stopping at the
    first failing step.  Returns one row per step: ``(step, position, status, detail)``."""
    steps: list[tuple[str, int, str, str]] = []
    root = new_work_dir(spark, "clinic-run")

    def record(step: str, status: str, detail: str) -> None:
        steps.append((step, len(steps) + 1, status, detail))

    fresh = source_freshness(spark, tables_dir).where(
        F.col("source").isin("sale_export", "patient_export", "payable_export"))
    errors = [r[0] for r in fresh.where("status = 'error'").select("source").collect()]
    record("source_freshness", "fail" if errors else "pass", ",".join(errors))
    if not errors:
        try:
            run_gate(spark, tables_dir, f"{root}/checks")
            record("data_tests", "pass", "")
        except quality.QualityGateFailed as failed:
            record("data_tests", "fail", ",".join(failed.failed))
    if all(s[2] == "pass" for s in steps):
        catalog = table_catalog(spark, tables_dir, ["sale_export", "patient_export",
                                                    "payable_export"])
        catalog.write.mode("overwrite").parquet(f"{root}/catalog")
        record("docs", "pass", "")
        register_sources(spark, tables_dir)
        built = materialize(spark, CLINIC_MODELS, f"{root}/models")
        record("models", "pass", ",".join(r[0] for r in built.collect()))
    for later in ["data_tests", "docs", "models"]:
        if later not in [s[0] for s in steps]:
            record(later, "skipped", "")
    return spark.createDataFrame(steps, "step string, position int, status string, detail string")
