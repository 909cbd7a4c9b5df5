"""Tables built from the sales lake and the client snapshots together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cleaning import WALK_IN_CLIENT, client_code, parse_day_first_time, parse_decimal_comma
from quayside.plans.clients import client_history, client_versions, newest_extraction, patient_rows
from quayside.plans.sales import CANCELLED, lake_rows, sale_rows
from quayside.workspace import new_work_dir


def as_known_at(rows: DataFrame, history: DataFrame, key: str, history_key: str, at: str, columns: Sequence[str]) -> DataFrame:
    """``rows`` with ``columns`` of the history row of the same key that was valid at time ``at``.

    History rows of a key don't overlap, so each row meets one at most and none is lost or repeated.
    The keys are matched by equality and the times within a match: a row is compared with the few
    versions of its own key, and adaptive execution splits a key that many rows share.
    """
    versions = history.select(F.col(history_key).alias("__key"), "valid_from", "valid_to", *columns)
    valid = (F.col("valid_from") <= F.col(at)) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to")))
    return rows.join(versions, (F.col(key) == F.col("__key")) & valid, "left").drop("__key", "valid_from", "valid_to")


def sales_facts(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Typed sale lines, each with its client's town and state as known when it was sold."""
    amount = lambda source, name: parse_decimal_comma(source).alias(name)
    typed = rows.select("Codigo", parse_day_first_time("Dataehora").alias("sold_at"), client_code("Cliente_Tutor").alias("client_code"),
                        "Item", amount("Quantidade", "quantity"), amount("Bruto", "gross"), amount("Desconto", "discount"),
                        amount("Liquido", "net"), "Situacao")
    return as_known_at(typed, history, "client_code", "Cliente_Codigo", "sold_at", ["Cidade", "UF"])


def sales_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales lake as a typed Parquet table with the clients' places, written and read back."""
    path = new_work_dir(spark, "sales-facts")
    facts = sales_facts(lake_rows(sale_rows(spark, tables_dir)), client_history(patient_rows(spark, tables_dir)))
    facts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def due_vaccinations(rows: DataFrame, as_of: str, interval: int) -> DataFrame:
    """``(client_code, animal, Item, last_date, due_date)`` of vaccinations to repeat by ``as_of``."""
    day = F.lit(as_of).cast("date")
    given = rows.where((F.col("date") <= day) & ~F.col("Situacao").eqNullSafe(F.lit(CANCELLED)) & (F.lower(F.trim("TipodoItem")) == "vacina"))
    known = given.select(client_code("Cliente_Tutor").alias("client_code"), F.lower(F.trim("Animal")).alias("animal"), "Item", "date").where(
        F.col("client_code").isNotNull() & (F.col("client_code") != WALK_IN_CLIENT) & F.col("animal").isNotNull() & F.col("Item").isNotNull())
    last = known.groupBy("client_code", "animal", "Item").agg(F.max("date").alias("last_date"))
    return last.withColumn("due_date", F.date_add("last_date", interval)).where(F.col("due_date") <= day)


def vaccine_recall_list(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-31", interval: int = 365) -> DataFrame:
    """Animals due for a repeat vaccination, with the phone number in the latest client snapshot."""
    due = due_vaccinations(lake_rows(sale_rows(spark, tables_dir)), as_of, interval)
    phones = client_versions(newest_extraction(patient_rows(spark, tables_dir))).select(
        F.col("Cliente_Codigo").alias("client_code"), F.col("Telefone").alias("phone"))
    return due.join(phones, "client_code", "left").select("client_code", "animal", "Item", "last_date", "due_date", "phone")


def bought_together(rows: DataFrame) -> DataFrame:
    """``(item_a, item_b, n_both, n_a, n_b, lift)`` for every pair of items that share a visit.

    A visit is a client and a day, and an item counts once in it.  ``lift`` compares the visits with both
    items with what their own frequencies would give by chance.
    """
    sold = rows.where(~F.col("Situacao").eqNullSafe(F.lit(CANCELLED))).select(
        client_code("Cliente_Tutor").alias("client_code"), "date", F.lower(F.trim("Item")).alias("item"))
    visits = (sold.where((F.col("client_code") != WALK_IN_CLIENT) & (F.col("item") != "")).groupBy("client_code", "date")
              .agg(F.sort_array(F.collect_set("item")).alias("items")))
    pairs = F.expr("explode(flatten(transform(items, (a, i) -> transform(slice(items, i + 2, size(items)), b -> struct(a AS item_a, b AS item_b)))))")
    both = visits.select(pairs.alias("pair")).groupBy("pair.item_a", "pair.item_b").agg(F.count("*").alias("n_both"))
    single = visits.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n"))
    own = lambda side: single.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"n_{side}"))
    n_visits = visits.agg(F.count("*").alias("n_visits"))  # one row
    return both.join(own("a"), "item_a").join(own("b"), "item_b").crossJoin(n_visits).select(
        "item_a", "item_b", "n_both", "n_a", "n_b", (F.col("n_both") * F.col("n_visits") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which items clients take on the same visit more often than chance."""
    return bought_together(lake_rows(sale_rows(spark, tables_dir)))
