"""One run over everything that has landed: clients, sales and debts go to their published tables, and
the files that were loaded leave the landing folder.

Each delivery lies in its own folder ``<landing>/<yyyyMMddHHmmssSSSSSS>-<file number>/<file name>``.
The run publishes first, then notes in its journal what became of each file, and only then moves the
loaded ones to ``<landing>-loaded``.  A crash at any step loses and repeats nothing: what wasn't
published is loaded by the next run, what was published but not noted replaces itself, and what was
noted is only moved.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.cleaning import null_tokens, parse_day_first_date, parse_day_first_time
from quayside.operators import lake
from quayside.operators.publish import move_files
from quayside.operators.writers import write_canonical
from quayside.plans.files import SALES_COLUMNS, parse_kinds
from quayside.sources import landed
from quayside.sources.csv import all_text_schema, read_canonical
from quayside.workspace import cut_lineage

log = logging.getLogger(__name__)

DATASETS = {"Animais_e_Clientes_": "clients", "Vendas_": "sales", "contas-a-pagar_": "debts"}
#: Each table's columns from the exports.
COLUMNS = {
    "clients": ["Cliente_Codigo", "Nome", "CPF_CNPJ", "E_mail", "Telefone", "Cidade", "UF", "Animal_Codigo", "Animal",
                "Especie", "Raca", "Sexo", "Nascimento", "Peso(kg)", "Observacao"],
    "sales": SALES_COLUMNS,
    "debts": ["Nodoc", "Data", "Vencimento", "Fornecedor", "Categoria", "Descricao", "Situacao", "Valor(R$)"]}
#: What a published row tells of its file; ``arrival`` puts files in order by time, then number.
ORIGIN = ["file_id", "file_name", "arrival"]
#: The lakes' keys, and which text holds the day and how it is read.
LAKES = {"sales": ("Codigo", "Dataehora", lambda c: F.to_date(parse_day_first_time(c))),
         "debts": ("Nodoc", "Data", parse_day_first_date)}


def table_schema(dataset: str):
    schema = all_text_schema([*ORIGIN, *COLUMNS[dataset]])
    return lake.lake_schema(schema) if dataset in LAKES else schema


def landed_deliveries(spark: SparkSession, landing: str) -> DataFrame:
    """The files in the landing folder: ``ORIGIN``, ``path``, ``kind`` and ``content``."""
    contents = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing).select("path", "content")
    # A scan leaves out files without a byte, so the listing that it has made anyway names all files.
    listed = spark.createDataFrame([(unquote(path),) for path in contents.inputFiles()], "path string")
    part = lambda n: F.element_at(F.split("path", "/"), n)
    place = F.struct(part(-2), part(-1)).alias("place")  # addresses of one file differ in their slashes
    files = listed.withColumn("place", place).join(contents.select(place, "content"), "place", "left").withColumn(
        "content", F.coalesce("content", F.lit(b"")))
    number = F.substring_index(part(-2), "-", -1)
    arrival = F.concat(F.substring_index(part(-2), "-", 1), F.lit("-"), F.lpad(number, 20, "0"))
    return files.select(number.cast("long").alias("file_id"), part(-1).alias("file_name"), arrival.alias("arrival"),
                        "path", "content").withColumn("kind", landed.kind_of("file_name"))


def _loaded_rows(parsed: landed.ParsedFiles, files: DataFrame, dataset: str) -> DataFrame:
    rows = null_tokens(landed.wide_rows(landed.with_normalized_header(parsed), COLUMNS[dataset]))
    origin = files.select("file_id", "file_name", "arrival")
    return rows.join(origin, "file_id").select(F.col("file_id").cast("string"), *ORIGIN[1:], *COLUMNS[dataset])


def publish_clients(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Replace the clients by all rows of the last file, unless those published come from a later one.
    Returns how many rows each file has in the table."""
    last = rows.agg(F.max("arrival")).first()[0]
    published = read_canonical(spark, path, table_schema("clients")) if lake.exists(spark, path) else rows.limit(0)
    if last and last >= (published.agg(F.max("arrival")).first()[0] or ""):
        write_canonical(rows.where(F.col("arrival") == last), path)
        published = read_canonical(spark, path, table_schema("clients"))
    return published.groupBy("file_id").agg(F.count("*").alias("n_published"))


def publish_days(spark: SparkSession, rows: DataFrame, path: str, dataset: str) -> DataFrame:
    """Merge sales or debts into their day lake, each from the last file that holds its key; rows
    without a key are all kept.  Returns how many rows each file has on the days that changed."""
    key, text, day = LAKES[dataset]
    latest = lake.latest_by_key(rows.where(F.col(key).isNotNull()), [key], "arrival").unionByName(rows.where(F.col(key).isNull()))
    dated = cut_lineage(latest.withColumn("date", day(text)))
    undated = dated.where("date IS NULL").groupBy(F.col(text).isNull().alias("empty")).count().collect()
    log.info("%s without a day: %s", dataset, {("empty" if r.empty else "unparsable"): r["count"] for r in undated})
    days: list[date] = lake.merge_into_day_lake(spark, dated, path, table_schema(dataset), [key], "arrival",
                                                clear_left_days=True, keep_null_keys=True)
    span = (days[0].isoformat(), days[-1].isoformat()) if days else ("9999-12-31", "9999-12-31")
    return (lake.read_day_lake(spark, path, table_schema(dataset), "date", *span)
            .groupBy("file_id").agg(F.count("*").alias("n_published")))


def load_landed_exports(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Load every export in ``landing`` into ``<root>/clients`` (one snapshot), ``<root>/sales`` and
    ``<root>/debts`` (day lakes), and tell what became of each file.

    One row per file: ``dataset``, ``outcome`` (``loaded``, ``rejected`` for a row longer than the
    header, ``ignored`` for other names), ``n_rows`` loaded, ``n_published`` of them in the tables
    after the run, and ``removed`` for files that left the folder.  Rejected and ignored files stay
    and are not read again.  A kind without files is logged.
    """
    work, journal = f"{root}/work/{uuid.uuid4().hex}", f"{root}/journal"
    files = landed_deliveries(spark, landing)
    present = cut_lineage(files.drop("content"))
    known = spark.read.parquet(journal) if lake.exists(spark, journal) else None
    new = present if known is None else present.join(known.select("arrival"), "arrival", "left_anti")
    if not new.isEmpty():
        contents = files if known is None else files.join(known.select("arrival"), "arrival", "left_anti")
        parsed = parse_kinds(spark, contents.drop("kind"), f"{work}/utf8")
        found = spark.createDataFrame([], "file_id long, long boolean, n_rows long")
        published = spark.createDataFrame([], "file_id string, n_published long")
        for kind, dataset in DATASETS.items():
            if kind not in parsed:
                log.info("no %s export has landed", dataset)
                continue
            counts = parsed[kind].rows.groupBy("file_id").agg(F.max("long").alias("long"), F.max("row_no").cast("long").alias("n_rows"))
            found = found.unionByName(counts)
            rows = _loaded_rows(parsed[kind], new, dataset)
            publish = publish_clients if dataset == "clients" else publish_days
            own = publish(spark, rows, f"{root}/{dataset}", *([dataset] if dataset in LAKES else []))
            published = published.unionByName(own)
        dataset = F.create_map(*[F.lit(x) for pair in DATASETS.items() for x in pair])[F.col("kind")]
        outcome = F.when(F.col("kind").isNull(), "ignored").when(F.col("long"), "rejected").otherwise("loaded")
        loaded = F.col("outcome") == "loaded"
        report = (new.join(found, "file_id", "left").join(published.withColumn("file_id", F.col("file_id").cast("long")), "file_id", "left")
                  .withColumn("outcome", outcome)
                  .select("file_id", "file_name", "arrival", "path", dataset.alias("dataset"), "outcome",
                          F.when(loaded, F.coalesce("n_rows", F.lit(0))).otherwise(0).cast("long").alias("n_rows"),
                          F.when(loaded, F.coalesce("n_published", F.lit(0))).otherwise(0).cast("long").alias("n_published"),
                          loaded.alias("removed")))
        report.coalesce(1).write.mode("append").parquet(journal)  # one small file: noted whole or not at all
    noted = spark.read.parquet(journal) if lake.exists(spark, journal) else None
    if noted is None:
        return spark.createDataFrame([], "file_id long, file_name string, dataset string, outcome string, "
                                         "n_rows long, n_published long, removed boolean")
    report = noted.join(present.select("arrival"), "arrival", "left_semi")
    folder = F.element_at(F.split("path", "/"), -2)
    move_files(report.where("removed").select(F.col("path").alias("source"), F.concat(
        F.lit(f"{landing.rstrip('/')}-loaded/"), folder, F.lit("/"), "file_name").alias("destination")))
    lake.remove_own(spark, work)
    return report.select("file_id", "file_name", "dataset", "outcome", "n_rows", "n_published", "removed")
