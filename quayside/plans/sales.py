"""Sales jobs: the day-partitioned sales lake and the reports built on its rows.

The weekly sales exports (``sale_export``) repeat sales across runs; the lake keeps each sale
from the latest extraction holding its ``Codigo`` and files every row under the calendar day
of its ``Dataehora``.  Reports take the lake rows, so they all agree on which lines count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import (WALK_IN_CLIENT, client_code, dec2, month_start,
                                         null_tokens, parse_day_first_time,
                                         parse_decimal_comma)
from quayside.operators import lake
from quayside.operators.sketches import approx_distinct_per_group, heavy_hitters, quantiles_per_group
from quayside.workspace import load_table, new_work_dir

CANCELLED = "Cancelada"


def sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "sale_export")


def upsert_by_code(sales: DataFrame) -> DataFrame:
    """Each sale's rows from the latest extraction holding its ``Codigo``, copies kept."""
    return lake.latest_by_key(sales, ["Codigo"], "extracted_at")


def dated_sales(sales: DataFrame) -> DataFrame:
    """Null tokens to null, latest extraction per sale, ``date`` from the day-first time."""
    clean = upsert_by_code(null_tokens(sales))
    return clean.withColumn("date", F.to_date(parse_day_first_time("Dataehora")))


def lake_rows(sales: DataFrame, strict: bool = False) -> DataFrame:
    """The rows the sales lake holds: dated sales with a parsed day.

    In strict mode a present but unparsable ``Dataehora`` raises before any result is used.
    """
    dated = dated_sales(sales)
    if strict:
        bad = dated.where(F.col("Dataehora").isNotNull() & F.col("date").isNull())
        sample = bad.select("Dataehora").limit(5).collect()
        if sample:
            raise lake.UnparsableDatesError(
                f"Dataehora values that do not parse, e.g. {[r[0] for r in sample]}")
    return dated.where(F.col("date").isNotNull())


def load_sales_lake(sales: DataFrame, lake_path: str, strict: bool = True,
                    reject_path: str | None = None) -> dict[str, int]:
    """Publish sales to ``lake_path`` as canonical CSV under ``date=YYYY-MM-DD/``.

    Strict mode fails before writing when a ``Dataehora`` does not parse; otherwise such rows
    go to ``reject_path`` (when given).  Undated rows are dropped and counted.  Only the days
    present in ``sales`` are rewritten.
    """
    dated = dated_sales(sales)
    bad = F.col("Dataehora").isNotNull() & F.col("date").isNull()
    if strict:
        sample = dated.where(bad).select("Dataehora").limit(5).collect()
        if sample:
            raise lake.UnparsableDatesError(
                f"Dataehora values that do not parse, e.g. {[r[0] for r in sample]}")
    elif reject_path:
        from quayside.operators.writers import write_canonical
        write_canonical(dated.where(bad).drop("date"), reject_path)
    return lake.write_day_lake(dated, lake_path, "Dataehora")


def sales_lake_schema(sales: DataFrame):
    return lake.lake_schema(sales.schema)


def read_sales_lake(spark: SparkSession, lake_path: str, schema,
                    date_from: str | None = None, date_to: str | None = None) -> DataFrame:
    return lake.read_day_lake(spark, lake_path, schema, "date", date_from, date_to)


def _lake_from_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    sales = sale_rows(spark, tables_dir)
    path = new_work_dir(spark, "sales-lake")
    load_sales_lake(sales, path, strict=False, reject_path=f"{path}-rejects")
    return read_sales_lake(spark, path, sales_lake_schema(sales)), path


# ---------------------------------------------------------------- jobs over (spark, tables_dir)

def sales_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the sales exports into the day-partitioned lake (lenient mode) and read it back."""
    df, _ = _lake_from_tables(spark, tables_dir)
    return df


def sales_upsert_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged sales table: every line of each sale's latest extraction, written and read back."""
    sales = sale_rows(spark, tables_dir)
    merged = upsert_by_code(sales).select(
        "Codigo", "extracted_at", "source_file", "Dataehora", "Cliente_Tutor", "TipodoItem",
        "Item", "Quantidade", "Liquido", "Situacao")
    path = new_work_dir(spark, "sales-merged")
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and net total per sale day of the loaded lake (cancelled sales and copies counted)."""
    return daily_totals(lake_rows(sale_rows(spark, tables_dir)))


def daily_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        dec2(F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0))).alias("total"))


def daily_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day partition of the loaded lake with its relative path and row count."""
    df, _ = _lake_from_tables(spark, tables_dir)
    return manifest(df)


def manifest(lake_df: DataFrame) -> DataFrame:
    return (lake_df.groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("date", F.concat(F.lit("date="), F.date_format("date", "yyyy-MM-dd"))
                    .alias("partition_path"), "n_rows"))


def scan_partitioned_lake(spark: SparkSession, tables_dir: str,
                          date_from: str | None = "2025-03-01",
                          date_to: str | None = "2025-06-30") -> DataFrame:
    """Read the published lake as one table, listing and reading only partitions in range."""
    sales = sale_rows(spark, tables_dir)
    path = new_work_dir(spark, "sales-lake")
    load_sales_lake(sales, path, strict=False)
    df = read_sales_lake(spark, path, sales_lake_schema(sales), date_from, date_to)
    return df.select("date", "source_file", "Codigo", "Dataehora", "Cliente_Tutor", "Liquido",
                     "Situacao")


def filter_date_range(spark: SparkSession, tables_dir: str, start: str = "2025-02-01",
                      end: str = "2025-03-31") -> DataFrame:
    """Sale rows whose parsed day lies in ``[start, end]``, repeated rows kept."""
    sales = null_tokens(sale_rows(spark, tables_dir), columns=["Dataehora"])
    day = F.to_date(parse_day_first_time("Dataehora"))
    return (sales.select("source_file", "Codigo", "Dataehora", day.alias("day"))
            .where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))


def _not_cancelled(rows: DataFrame) -> DataFrame:
    return rows.where(~F.col("Situacao").eqNullSafe(F.lit(CANCELLED)))


def _with_client(rows: DataFrame) -> DataFrame:
    return rows.withColumn("client_code", client_code("Cliente_Tutor")).where(
        F.col("client_code").isNotNull())


def visit_summary(rows: DataFrame) -> DataFrame:
    return (_with_client(_not_cancelled(rows)).groupBy("client_code").agg(
        F.min("date").alias("first_visit"), F.max("date").alias("last_visit"),
        F.countDistinct("date").alias("n_visits"), F.countDistinct("Codigo").alias("n_sales"),
        dec2(F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0))).alias("net_total")))


def client_visit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: first and last visit day, visit days, sales and net spend."""
    return visit_summary(lake_rows(sale_rows(spark, tables_dir)))


def top_clients_by_revenue(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` registered clients (walk-in buyer excluded) with the highest net spend."""
    rows = _with_client(_not_cancelled(lake_rows(sale_rows(spark, tables_dir))))
    rows = rows.where(F.col("client_code") != WALK_IN_CLIENT)
    per_client = rows.groupBy("client_code").agg(
        dec2(F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0))).alias("net_total"),
        F.min("Cliente").alias("client_name"))
    # A global top-k: each partition keeps its own best k before one small final sort.
    w = Window.orderBy(F.col("net_total").desc(), F.col("client_code").asc())
    top = per_client.orderBy(F.col("net_total").desc(), F.col("client_code").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "client_code",
                      "client_name", "net_total")


def lapsed_clients(spark: SparkSession, tables_dir: str, as_of: str = "2026-12-31",
                   gap: int = 180) -> DataFrame:
    """Returning clients (two visit days or more) whose last visit is over ``gap`` days old."""
    s = visit_summary(lake_rows(sale_rows(spark, tables_dir)))
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_visit"))
    return (s.where((F.col("client_code") != WALK_IN_CLIENT) & (F.col("n_visits") >= 2)
                    & (days > gap))
            .select("client_code", "last_visit", "n_visits", days.cast("int").alias("days_since")))


def monthly_revenue_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly lines and net revenue per item type, ignoring case and surrounding spaces."""
    rows = _not_cancelled(lake_rows(sale_rows(spark, tables_dir)))
    return (rows.withColumn("item_type", F.lower(F.trim("TipodoItem")))
            .groupBy(month_start("date").alias("month"), "item_type")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 dec2(F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0)))
                 .alias("net_total")))


def staff_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales count and net revenue per staff member."""
    rows = _not_cancelled(lake_rows(sale_rows(spark, tables_dir)))
    return (rows.groupBy(month_start("date").alias("month"), "Vendedor")
            .agg(F.countDistinct("Codigo").alias("n_sales"),
                 dec2(F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0)))
                 .alias("net_total")))


def payment_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly share of net revenue by payment method."""
    rows = _not_cancelled(lake_rows(sale_rows(spark, tables_dir)))
    per = (rows.groupBy(month_start("date").alias("month"),
                        F.col("FormadePagamento").alias("method"))
           .agg(F.countDistinct("Codigo").alias("n_sales"),
                dec2(F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0)))
                .alias("net_total")))
    month_total = F.sum("net_total").over(Window.partitionBy("month"))
    return per.withColumn(
        "share", F.when(month_total != 0, F.col("net_total").cast("double")
                        / month_total.cast("double")))


def sales_orphan_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buying clients whose padded code appears in no client snapshot."""
    rows = _with_client(lake_rows(sale_rows(spark, tables_dir)))
    parents = (load_table(spark, tables_dir, "patient_export")
               .select(client_code("Cliente_Codigo").alias("client_code"))
               .where(F.col("client_code").isNotNull()).distinct())
    return (rows.join(parents, "client_code", "left_anti").groupBy("client_code")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def sale_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose status changed between consecutive extractions that hold them."""
    sales = sale_rows(spark, tables_dir)
    per = sales.groupBy("Codigo", "extracted_at").agg(F.min("Situacao").alias("status"))
    w = Window.partitionBy("Codigo").orderBy("extracted_at")
    pairs = per.select("Codigo", F.col("extracted_at").alias("from_extracted_at"),
                       F.col("status").alias("from_status"),
                       F.lead("extracted_at").over(w).alias("to_extracted_at"),
                       F.lead("status").over(w).alias("to_status"))
    return (pairs.where(F.col("to_extracted_at").isNotNull()
                        & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .select("Codigo", "from_extracted_at", "to_extracted_at", "from_status", "to_status"))


def late_sales_report(spark: SparkSession, tables_dir: str, threshold_days: int = 8) -> DataFrame:
    """Sales first exported more than ``threshold_days`` after they happened."""
    sales = sale_rows(spark, tables_dir)
    per = sales.groupBy("Codigo").agg(
        F.min(parse_day_first_time("Dataehora")).alias("sale_time"),
        F.min("extracted_at").alias("first_extracted_at"))
    lag = F.timestamp_diff("MICROSECOND", F.col("sale_time"), F.col("first_extracted_at"))
    day_micros = 86_400 * 1_000_000
    return (per.where(F.col("sale_time").isNotNull() & (lag > threshold_days * day_micros))
            .select("Codigo", "sale_time", "first_extracted_at",
                    F.floor(lag / day_micros).cast("int").alias("days_late")))


def duplicate_sale_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sale_export rows that occur more than once, with their number of copies."""
    return repeated_rows(sale_rows(spark, tables_dir))


def repeated_rows(rows: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with ``n_copies``.

    Only hashes of the rows are shuffled to find candidates, whose rows are then compared whole.
    """
    columns = [F.col(f"`{c}`") for c in rows.columns]
    hashed = rows.withColumn("__row", F.xxhash64(*columns))
    again = lake.few_sent(hashed.groupBy("__row").agg(F.count("*").alias("__n")).where("__n > 1").select("__row"), 5_000_000)
    return (hashed.join(again, "__row", "left_semi").groupBy(*columns)
            .agg(F.count(F.lit(1)).alias("n_copies")).where("n_copies > 1"))


def approx_distinct_clients_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct clients per sale day (HyperLogLog++, 1% relative error)."""
    rows = _with_client(lake_rows(sale_rows(spark, tables_dir)))
    return approx_distinct_per_group(rows, ["date"], "client_code", "approx_clients")


def ticket_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of ticket value per month of each ticket's first day."""
    rows = _not_cancelled(lake_rows(sale_rows(spark, tables_dir)))
    tickets = rows.groupBy("Codigo").agg(
        F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0)).cast("double").alias("value"),
        month_start(F.min("date")).alias("month"))
    return quantiles_per_group(tickets, ["month"], "value", {"p50": 0.5, "p90": 0.9, "p99": 0.99},
                               count_alias="n_sales")


def hot_clients_heavy_hitters(spark: SparkSession, tables_dir: str,
                              support: float = 0.01) -> DataFrame:
    """Client codes holding more than ``support`` of the sale rows that name a client."""
    rows = _with_client(sale_rows(spark, tables_dir))
    return heavy_hitters(rows, "client_code", support)


def client_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of first visit and months since then: how many of its clients came back."""
    rows = _with_client(_not_cancelled(lake_rows(sale_rows(spark, tables_dir))))
    return retention(rows.where(F.col("client_code") != WALK_IN_CLIENT))


def retention(visits: DataFrame) -> DataFrame:
    """Cohorts of ``client_code`` by the month of the first ``date``, with the share active in
    each later month.  Clients and months are reduced to distinct pairs before anything else."""
    months = visits.select("client_code", month_start("date").alias("month")).distinct()
    first = months.groupBy("client_code").agg(F.min("month").alias("cohort"))
    active = (months.join(first, "client_code")
              .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "n_active", "cohort_size",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"))


def restatements(sales: DataFrame) -> DataFrame:
    """``(month, known_at, n_sales, net_total, change)``: each month's figures whenever an extraction
    changed them.

    An extraction adds its sales' figures to their months and takes off what the one before it that held
    the same sale had put there.  So every row is read once, whatever the number of extractions.
    """
    clean = null_tokens(sales).withColumn("date", F.to_date(parse_day_first_time("Dataehora")))
    held = clean.select("Codigo", "extracted_at").distinct().withColumn(
        "until", F.lead("extracted_at").over(Window.partitionBy("Codigo").orderBy("extracted_at")))
    figures = (_not_cancelled(clean.where("date IS NOT NULL")).groupBy("Codigo", "extracted_at", month_start("date").alias("month"))
               .agg(F.coalesce(F.sum(parse_decimal_comma("Liquido")), F.lit(0)).alias("net")).join(held, ["Codigo", "extracted_at"]))
    moves = F.explode(F.array(F.struct(F.col("extracted_at").alias("known_at"), F.lit(1).alias("sign")),
                              F.struct(F.col("until").alias("known_at"), F.lit(-1).alias("sign"))))
    changes = (figures.select("month", "net", moves.alias("at")).where("at.known_at IS NOT NULL").groupBy("month", "at.known_at")
               .agg(F.sum("at.sign").alias("sales"), dec2(F.sum(F.col("net") * F.col("at.sign"))).alias("change")).where("sales <> 0 OR change <> 0"))
    so_far = Window.partitionBy("month").orderBy("known_at")
    return changes.select("month", "known_at", F.sum("sales").over(so_far).alias("n_sales"), dec2(F.sum("change").over(so_far)).alias("net_total"), "change")


def revenue_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How later sales extractions restated each month's net revenue."""
    return restatements(sale_rows(spark, tables_dir))


def sales_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sale lines and net revenue per species of the sold-to animal."""
    return _species_totals(spark, tables_dir, ["month", "species"])


def client_spend_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sale lines and net spend per client and species of the sold-to animal."""
    return _species_totals(spark, tables_dir, ["client_code", "species", "month"]).where("client_code IS NOT NULL")


def _species_totals(spark: SparkSession, tables_dir: str, by: list[str]) -> DataFrame:
    from quayside.plans.clients import latest_snapshot
    rows = _not_cancelled(lake_rows(sale_rows(spark, tables_dir)))
    rows = rows.withColumn("client_code", client_code("Cliente_Tutor")).withColumn(
        "animal_key", F.lower(F.trim("Animal"))).withColumn("month", month_start("date"))
    # Lines are added up per client and animal first: the join then meets each animal once a month.
    rows = rows.groupBy("client_code", "animal_key", "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(parse_decimal_comma("Liquido")).alias("net"))
    animals = (latest_snapshot(spark, tables_dir)
               .select(F.col("Cliente_Codigo").alias("client_code"),
                       F.lower(F.trim("Animal")).alias("animal_key"), "Especie")
               .where(F.col("animal_key").isNotNull())
               .groupBy("client_code", "animal_key").agg(F.min("Especie").alias("species")))
    # Rows without a client or an animal cannot match; keeping them out of the join keeps the
    # walk-in buyer (a tenth of all rows, never with an animal) from becoming one hot task.
    can_match = F.col("client_code").isNotNull() & F.col("animal_key").isNotNull()
    matched = rows.where(can_match).join(animals, ["client_code", "animal_key"], "left")
    unmatched = rows.where(~can_match).withColumn("species", F.lit(None).cast("string"))
    both = matched.unionByName(unmatched)
    return (both.groupBy(*by)
            .agg(F.sum("n").alias("n_lines"),
                 dec2(F.coalesce(F.sum("net"), F.lit(0))).alias("net_total")))
