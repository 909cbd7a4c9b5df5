"""Named jobs, each a function of ``(spark, tables_dir)``.

Beside the job modules, ``<job>.sql`` files hold reference SQL (DuckDB dialect, over the
tables registered as views under their names) stating what a job returns; tests compare the
jobs with them.  ``sales_lake_rows.sql`` is a shared common-table prefix that sales files
include with the ``/*sales_lake_rows*/`` marker.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with the shared sales-lake prefix filled in."""
    pkg = resources.files(__name__)
    text = (pkg / f"{name}.sql").read_text(encoding="utf-8")
    if "/*sales_lake_rows*/" in text:
        text = text.replace("/*sales_lake_rows*/",
                            (pkg / "sales_lake_rows.sql").read_text(encoding="utf-8"))
    return text


def reference_names() -> list[str]:
    pkg = resources.files(__name__)
    return sorted(p.name[:-4] for p in pkg.iterdir()
                  if p.name.endswith(".sql") and p.name != "sales_lake_rows.sql")
