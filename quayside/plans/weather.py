"""Weather jobs over the per-city weekly feed (``weather_days``) and watched cities.

Each fetch of a city-week is a group of rows sharing ``(city, semana, fetched_at)``.  Weeks
can be fetched more than once; the latest fetch of a week is the published one, and the
latest fetch of a day holds its current values.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.cleaning import dec2, parse_decimal_comma
from quayside.operators import lake
from quayside.workspace import cut_lineage, load_table, new_work_dir

FEED_COLUMNS = ["name", "datetime", "tempmax", "tempmin", "temp", "feelslike", "humidity",
                "precip", "precipprob", "preciptype", "windspeed", "winddir", "pressure",
                "cloudcover", "uvindex", "sunrise", "sunset", "conditions", "description", "icon"]

# The feed's request: path segments city/start/end and the fixed query string; {key} stands
# for the secret, which is filled in only inside the fetching task.
URL_QUERY = "?unitGroup=metric&include=days&key={key}&contentType=csv"

CANCELLED = "Cancelada"

log = logging.getLogger(__name__)


def weather_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "weather_days")


def latest_week_fetch(df: DataFrame) -> DataFrame:
    """For each (city, semana) the rows of its latest fetch."""
    return lake.latest_by_key(df, ["city", "semana"], "fetched_at")


def number(c: str):
    """Feed text as a double; empty or malformed text is null."""
    return F.when(F.trim(c) != "", F.col(c).try_cast("double"))


def exact_number(c: str):
    """Feed text as an exact decimal, for sums and means."""
    return F.when(F.trim(c) != "", F.col(c).try_cast("decimal(20,6)"))


def latest_day_values(df: DataFrame) -> DataFrame:
    """One row per (city, day) with the values of its greatest ``fetched_at``."""
    latest = lake.latest_row_by_key(df, ["city", "datetime"], "fetched_at")
    return latest.select(
        "city", F.to_date("datetime").alias("day"), F.to_date("semana").alias("semana"),
        "fetched_at", number("tempmin").alias("tempmin"), number("temp").alias("temp"),
        number("tempmax").alias("tempmax"), number("precip").alias("precip"), "conditions")


def weather_latest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city-day with its most recently fetched values."""
    return latest_day_values(weather_rows(spark, tables_dir))


def weather_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days whose temperatures changed between their first and latest fetch."""
    df = weather_rows(spark, tables_dir)
    first = F.min_by(F.struct("tempmin", "temp", "tempmax"), "fetched_at")
    last = F.max_by(F.struct("tempmin", "temp", "tempmax"), "fetched_at")
    per = df.groupBy("city", "datetime").agg(
        F.count(F.lit(1)).alias("n_fetches"), first.alias("f"), last.alias("l"))
    changed = (~F.col("f.tempmin").eqNullSafe(F.col("l.tempmin"))
               | ~F.col("f.temp").eqNullSafe(F.col("l.temp"))
               | ~F.col("f.tempmax").eqNullSafe(F.col("l.tempmax")))
    first_temp = F.when(F.trim("f.temp") != "", F.col("f.temp").try_cast("double"))
    last_temp = F.when(F.trim("l.temp") != "", F.col("l.temp").try_cast("double"))
    return (per.where((F.col("n_fetches") > 1) & changed)
            .select("city", F.to_date("datetime").alias("day"), "n_fetches",
                    first_temp.alias("first_temp"), last_temp.alias("last_temp"),
                    (last_temp - first_temp).alias("delta_temp")))


def week_summary(latest: DataFrame) -> DataFrame:
    """Per city-week: distinct days, lowest tempmin, mean temp, highest tempmax."""
    return latest.groupBy("city", F.to_date("semana").alias("semana")).agg(
        F.countDistinct("datetime").alias("n_days"),
        F.min(exact_number("tempmin")).cast("double").alias("tempmin_min"),
        F.avg(exact_number("temp")).cast("double").alias("temp_avg"),
        F.max(exact_number("tempmax")).cast("double").alias("tempmax_max"))


def weekly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weather summary table: one row per city-week from its latest fetch."""
    return week_summary(latest_week_fetch(weather_rows(spark, tables_dir)))


def weather_week_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published city-weeks missing one or more of their seven days."""
    latest = latest_week_fetch(weather_rows(spark, tables_dir))
    start = F.to_date("semana")
    days = latest.groupBy("city", start.alias("semana")).agg(
        F.collect_set(F.to_date("datetime")).alias("present"))
    week = F.sequence(F.col("semana"), F.date_add("semana", 6))
    missing = F.array_sort(F.array_except(week, F.col("present")))
    return (days.select("city", "semana",
                        F.size(F.array_intersect(week, F.col("present"))).cast("long")
                        .alias("n_days"), missing.alias("missing_days"))
            .where(F.size("missing_days") > 0))


def weather_monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climate per city from each day's latest values."""
    days = latest_day_values(weather_rows(spark, tables_dir))
    return days.groupBy("city", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("temp").alias("temp_avg"),
        F.min("tempmin").alias("tempmin_min"), F.max("tempmax").alias("tempmax_max"),
        F.sum("precip").alias("precip_total"),
        F.count(F.when(F.col("precip") > 0, 1)).alias("rainy_days"))


def daily_sales(rows: DataFrame) -> DataFrame:
    """Per day with lake rows: distinct non-cancelled sales and their net total."""
    live = ~F.col("Situacao").eqNullSafe(F.lit(CANCELLED))
    return rows.groupBy("date").agg(
        F.countDistinct(F.when(live, F.col("Codigo"))).alias("n_sales"),
        dec2(F.coalesce(F.sum(F.when(live, parse_decimal_comma("Liquido"))), F.lit(0)))
        .alias("net_total"))


def weather_sales_daily(spark: SparkSession, tables_dir: str, city: str = "Assis") -> DataFrame:
    """Each sale day's figures next to that day's weather in ``city``."""
    from quayside.plans.sales import lake_rows, sale_rows
    sales = daily_sales(lake_rows(sale_rows(spark, tables_dir)))
    wx = (latest_day_values(weather_rows(spark, tables_dir).where(F.col("city") == city))
          .select(F.col("day").alias("date"), "temp", "precip"))
    return sales.join(wx, "date", "left").select("date", "n_sales", "net_total", "temp", "precip")


def _latest_week_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_week_fetch(weather_rows(spark, tables_dir))


def project_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and the three temperatures of each city-week's latest fetch, text unchanged."""
    return _latest_week_rows(spark, tables_dir).select(
        "city", "semana", "datetime", "tempmin", "temp", "tempmax")


def project_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, description and icon of each city-week's latest fetch, text unchanged."""
    return _latest_week_rows(spark, tables_dir).select(
        "city", "semana", "datetime", "description", "icon")


def with_row_index(df: DataFrame) -> DataFrame:
    """Number rows from 0 within each city-week in ascending day order."""
    w = Window.partitionBy("city", "semana").orderBy("datetime")
    return df.withColumn("row_index", (F.row_number().over(w) - 1).cast("int"))


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 0-based row number each landed city-week projection carries."""
    return with_row_index(_latest_week_rows(spark, tables_dir)).select(
        "city", "semana", "datetime", "row_index")


def window_ends(starts: DataFrame, start_col: str, days: int = 6) -> DataFrame:
    return starts.select(F.col(start_col).alias("window_start"),
                         F.date_add(start_col, days).alias("window_end"))


def window_end(spark: SparkSession, tables_dir: str, days: int = 6) -> DataFrame:
    """Each distinct request window start with its end ``days`` later."""
    starts = weather_rows(spark, tables_dir).select(F.to_date("semana").alias("s")).distinct()
    return window_ends(starts, "s", days)


def request_url(host: str, city, start, end):
    """The feed URL for a city and window; the secret stays the literal ``{key}``."""
    return F.concat(F.lit(host.rstrip("/") + "/"), city, F.lit("/"),
                    F.date_format(start, "yyyy-MM-dd"), F.lit("/"),
                    F.date_format(end, "yyyy-MM-dd"), F.lit(URL_QUERY))


def requests_for(weeks: DataFrame, host: str, days: int = 6) -> DataFrame:
    """``(city, semana, window_end, url)`` for each city-week of ``weeks``."""
    return weeks.select("city", "semana", F.date_add("semana", days).alias("window_end")).select(
        "city", "semana", "window_end",
        request_url(host, F.col("city"), F.col("semana"), F.col("window_end")).alias("url"))


def request_urls(spark: SparkSession, tables_dir: str,
                 host: str = "http://feed.test/timeline") -> DataFrame:
    """The feed URL of every distinct city-week in the feed table."""
    weeks = weather_rows(spark, tables_dir).select(
        "city", F.to_date("semana").alias("semana")).distinct()
    return requests_for(weeks, host)


def pending_weeks(cities: DataFrame, loaded: DataFrame, start: str, as_of: str) -> DataFrame:
    """Finished Monday-to-Sunday weeks each active city still needs.

    A city's weeks start at the first Monday on or after the later of ``start`` and its
    ``added_on``; a week is finished when its Monday plus 7 days is on or before ``as_of``.
    Weeks already in ``loaded`` (``city``, ``semana`` as a date) are left out.
    """
    first = F.greatest(F.lit(start).cast("date"), F.col("added_on"))
    # dayofweek: Sunday=1 ... Saturday=7; days forward to the next Monday (0 when Monday).
    first_monday = F.date_add(first, ((F.lit(9) - F.dayofweek(first)) % 7).cast("int"))
    last_monday = F.date_sub(F.lit(as_of).cast("date"), 7)
    weeks = (cities.where(F.col("active"))
             .select("city", first_monday.alias("m0"), last_monday.alias("m1"))
             .where(F.col("m0") <= F.col("m1"))
             .select("city", F.explode(F.sequence("m0", "m1", F.expr("INTERVAL 7 DAYS")))
                     .alias("semana")))
    return weeks.join(loaded.select("city", "semana").distinct(), ["city", "semana"],
                      "left_anti")


def weekly_backfill(spark: SparkSession, tables_dir: str, start: str = "2025-01-01",
                    as_of: str = "2026-12-31") -> DataFrame:
    """Pending (city, week) requests with their window end."""
    cities = load_table(spark, tables_dir, "weather_cities")
    loaded = weather_rows(spark, tables_dir).select("city", F.to_date("semana").alias("semana"))
    return pending_weeks(cities, loaded, start, as_of).select(
        "city", "semana", F.date_add("semana", 6).alias("window_end"))


def load_audit(cities: DataFrame, days: DataFrame, first_load: str, as_of: str, start: str) -> DataFrame:
    """What each weekly load requested and got: ``(load_date, city, semana, status, fetched_at)``.

    Loads begin every Monday from ``first_load`` to ``as_of``, and a response belongs to the load in
    whose week it was fetched.  The first one of a city-week is ``published``, those of later loads are
    ``replaced``, and every load between the week's end and its first response was ``missing`` it, if
    the city is active.  Weeks before ``start`` and before a city was added are not requested.
    """
    load = F.to_date(F.date_trunc("week", "fetched_at"))
    answers = (days.select("city", F.to_date("semana").alias("semana"), load.alias("load_date"), "fetched_at")
               .where(F.col("load_date").between(F.lit(first_load).cast("date"), F.lit(as_of).cast("date")))
               .groupBy("city", "semana", "load_date").agg(F.max("fetched_at").alias("fetched_at")))
    first = answers.groupBy("city", "semana").agg(F.min("load_date").alias("first"))
    answered = answers.join(first, ["city", "semana"]).select(
        "load_date", "city", "semana", F.when(F.col("load_date") > F.col("first"), "replaced").otherwise("published").alias("status"), "fetched_at")

    none_loaded = days.select("city", F.to_date("semana").alias("semana")).limit(0)
    waiting = pending_weeks(cities, none_loaded, start, as_of).join(first, ["city", "semana"], "left")
    since, until = F.date_add("semana", 7), F.coalesce(F.date_sub("first", 7), F.lit(as_of).cast("date"))
    missing = waiting.where(since <= until).select(
        F.explode(F.sequence(since, until, F.expr("INTERVAL 7 DAYS"))).alias("load_date"), "city", "semana",
        F.lit("missing").alias("status"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"))
    return answered.unionByName(missing)


def weather_load_audit(spark: SparkSession, tables_dir: str, first_load: str = "2025-01-13",
                       as_of: str = "2027-01-04", start: str = "2025-01-01") -> DataFrame:
    """Every weekly load's requests, with missing responses and replaced weeks."""
    return load_audit(load_table(spark, tables_dir, "weather_cities"), weather_rows(spark, tables_dir), first_load, as_of, start)


def publish_by_key_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each city-week's latest fetch as all-text ORC under city=/semana= folders and
    read the whole table back."""
    from quayside.operators.publish import publish_key_week_orc, read_key_week_orc
    latest = _latest_week_rows(spark, tables_dir).select(
        "city", "semana", "datetime", "tempmin", "temp", "tempmax", "description", "icon")
    path = new_work_dir(spark, "weather-orc")
    publish_key_week_orc(latest, path)
    values = ["datetime", "tempmin", "temp", "tempmax", "description", "icon"]
    return read_key_week_orc(spark, path, columns=values).select("city", "semana", *values)


def export_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the weather summary as ``weather_summary`` and export it as Parquet under
    ``<root>/weather_summary``, replacing an earlier export; read the export back."""
    from quayside.operators.publish import export_table_parquet
    weekly_summary(spark, tables_dir).createOrReplaceTempView("weather_summary")
    root = new_work_dir(spark, "exports")
    dest = export_table_parquet(spark, "weather_summary", root)
    return spark.read.parquet(dest)


def refetch_weeks(spark: SparkSession, lake_path: str, template: str, land: str, first_week: str, last_week: str,
                  secret: str = "") -> DataFrame:
    """Request every published city-week from ``first_week`` to ``last_week`` again and replace those
    that were answered, each whole; returns the table read back.

    A week without a response is logged and keeps its rows, and no other week's files are touched.  The
    response's own columns decide what is published, so it may tell when it was fetched.
    """
    from quayside.operators.publish import publish_key_week_orc, read_key_week_orc
    published = read_key_week_orc(spark, lake_path)
    columns = [c for c in published.columns if c not in ("city", "semana")]
    weeks = published.select("city", "semana").where(F.col("semana").between(
        F.lit(first_week).cast("date"), F.lit(last_week).cast("date"))).distinct()
    landed = fetch_weeks(spark, requests_from_template(weeks, template), land, secret, columns=columns)
    publish_key_week_orc(landed.select(*columns, "city", "semana"), lake_path)
    return read_key_week_orc(spark, lake_path, columns=columns)


# ---------------------------------------------------------------- fetching and the weekly load

def requests_from_template(weeks: DataFrame, template: str, days: int = 6) -> DataFrame:
    """``(city, semana, window_end, url)`` with ``url`` filled from a template holding
    ``{city}``, ``{start}``, ``{end}`` and, for the secret, ``{key}``."""
    from quayside.sources.feed import url_from_template
    w = weeks.select("city", "semana", F.date_add("semana", days).alias("window_end"))
    return w.withColumn("url", url_from_template(template))


def fetch_weeks(spark: SparkSession, requests: DataFrame, land: str, secret: str = "",
                parallelism: int | None = None, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Fetch one CSV per request into ``land`` and return the landed rows tagged with the
    request's city and week; a request without a response adds no rows."""
    from quayside.sources.feed import fetch_to_landing, read_landed_feed
    status = fetch_to_landing(requests, land, secret, parallelism)
    status.write.mode("overwrite").parquet(f"{land.rstrip('/')}/_requests")
    missing = spark.read.parquet(f"{land.rstrip('/')}/_requests").where("status <> 'ok'")
    n_missing = missing.count()
    if n_missing:
        log.warning("%d requests had no response", n_missing)
    if spark.read.parquet(f"{land.rstrip('/')}/_requests").where("status = 'ok'").isEmpty():
        return spark.createDataFrame([], ", ".join(
            [f"{c} string" for c in columns] + ["city string", "semana date"]))
    return read_landed_feed(spark, land, columns)


def land_projections(landed: DataFrame, root: str) -> None:
    """Write the two projections of the landed weeks, each with its 0-based row index, as
    plain CSV under ``<root>/temperatures`` and ``<root>/conditions``."""
    from quayside.operators.publish import write_small_csv
    indexed = with_row_index(landed).withColumn("semana", F.col("semana").cast("string"))
    write_small_csv(indexed.select("city", "semana", "row_index", "datetime", "tempmin", "temp",
                                   "tempmax"), f"{root}/temperatures", ["city", "semana"])
    write_small_csv(indexed.select("city", "semana", "row_index", "datetime", "description", "icon"),
                    f"{root}/conditions", ["city", "semana"])


def weekly_load(spark: SparkSession, cities: DataFrame, template: str, root: str,
                start: str = "2025-01-01", as_of: str = "2027-01-04",
                secret: str = "", refetch: DataFrame | None = None) -> DataFrame:
    """One weekly weather load under ``root``: request every pending city-week, land the
    responses and their projections, publish them as all-text ORC by city and week, check the
    published rows, then build the summary and export it as Parquet to
    ``<root>/exports/weather_summary``.  Returns the summary.

    ``refetch`` lists weeks ``(city, semana)`` to request again although they are loaded.  Each run
    lands in its own folder and replaces only the weeks it has fetched; a refetched week without a
    response keeps its rows.
    """
    from quayside.operators import quality
    from quayside.operators.publish import publish_key_week_orc, read_key_week_orc
    from quayside.streaming.upserts import _exists
    lake_path = f"{root}/lake"
    if _exists(spark, lake_path):
        loaded = read_key_week_orc(spark, lake_path, columns=FEED_COLUMNS).select("city", "semana").distinct()
    else:
        loaded = spark.createDataFrame([], "city string, semana date")
    pending = pending_weeks(cities, loaded, start, as_of)
    if refetch is not None:
        pending = pending.unionByName(refetch.select("city", "semana")).distinct()
    land = f"{root}/landing/run={uuid.uuid4().hex}"
    # Read once: opening the many small responses takes longer than their rows do.
    landed = cut_lineage(fetch_weeks(spark, requests_from_template(pending, template), land, secret))
    land_projections(landed, f"{root}/projections")
    publish_key_week_orc(landed.select("city", "semana", *FEED_COLUMNS), lake_path)
    published = cut_lineage(read_key_week_orc(spark, lake_path, columns=FEED_COLUMNS))
    checks = {"unique_city_day": quality.unique(published, ["city", "datetime"]),
              "datetime_present": published.where(F.col("datetime").isNull())}
    quality.gate(quality.failure_report(spark, checks), f"{root}/checks")
    summary = week_summary(published.withColumn("semana", F.date_format("semana", "yyyy-MM-dd")))
    dest = f"{root}/exports/weather_summary"
    summary.write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest)
