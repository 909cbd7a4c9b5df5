"""Column expressions for the text that clinic exports deliver.

Every function here builds a Spark ``Column`` from built-in functions only, so the work stays
inside whole-stage code generation and needs no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The exact values that CSV exports use for "no value": compared to the whole field,
# case-sensitive and untrimmed.  These are the default missing-value markers of the pandas
# CSV reader the exports were designed around.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

WALK_IN_CLIENT = "000000001"

# Patterns end with \z, since $ would also match before a line break at the end.
_DAY_FIRST_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"
_DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
_DECIMAL_COMMA = r"^-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,2})?\z"
_CLIENT_CODE = r"^\d{1,9}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """The value, or null when it equals one of ``tokens`` exactly."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def is_missing(c: str | Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """True when the value is null or a null token."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS,
                columns: Iterable[str] | None = None) -> DataFrame:
    """Replace null tokens by null in every text column (or in ``columns``), in one projection.

    Other columns pass through untouched, so applying it twice equals applying it once.
    """
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    return df.select([
        null_if_token(F.col(f"`{f.name}`"), tokens).alias(f.name) if f.name in targets
        else F.col(f"`{f.name}`") for f in df.schema.fields])


def _day_first_fields(c: Column) -> list[Column]:
    # One regular expression checks the shape elsewhere; the numbers are cut out without any, as splitting
    # by a pattern costs more than all the rest.
    cut, date, time = F.substring_index, F.substring_index(c, " ", 1), F.substring_index(c, " ", -1)
    parts = [cut(date, "/", 1), cut(cut(date, "/", 2), "/", -1), cut(date, "/", -1), cut(time, ":", 1), cut(time, ":", -1)]
    return [part.try_cast("int") for part in parts]


def parse_day_first_time(c: str | Column) -> Column:
    """Parse ``d/M/yyyy H:m`` (one or two digits for day, month, hour and minute, four for the
    year, one space, nothing else) into a zone-less timestamp; null when the text has another
    shape or names an impossible date or time."""
    c = _col(c)
    day, month, year, hour, minute = _day_first_fields(c)
    return F.when(
        c.rlike(_DAY_FIRST_TIME) & hour.between(0, 23) & minute.between(0, 59),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))


def parse_day_first_date(c: str | Column) -> Column:
    """Parse ``d/M/yyyy`` (no time) into a date; null for other shapes or impossible dates."""
    c = _col(c)
    day, month, year, *_ = _day_first_fields(c)
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(_DAY_FIRST_DATE), F.to_date(ts))


def day_of(ts: str | Column) -> Column:
    """Calendar day of a zone-less timestamp (no time-zone shift)."""
    return F.to_date(_col(ts))


def iso_day_text(d: str | Column) -> Column:
    return F.date_format(_col(d), "yyyy-MM-dd")


def parse_decimal_comma(c: str | Column) -> Column:
    """Read a Brazilian-format amount (``1.234,56``, ``48,20``, ``-12``) as ``decimal(18,2)``.

    Valid: optional minus, digits either plain or in dot-separated groups of three after a
    first group of one to three, then optionally a comma and one or two digits.  Anything else
    is null, including null tokens.
    """
    c = _col(c)
    plain = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(c.rlike(_DECIMAL_COMMA), plain.try_cast("decimal(18,2)"))


def is_decimal_comma(c: str | Column) -> Column:
    return parse_decimal_comma(c).isNotNull()


def client_code(c: str | Column) -> Column:
    """A client code of one to nine digits, left-padded with zeros to nine; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(_CLIENT_CODE), F.lpad(c, 9, "0"))


def month_start(d: str | Column) -> Column:
    return F.trunc(_col(d), "month")


def dec2(c: Column) -> Column:
    """Cast a sum to the money type used by every report."""
    return c.cast("decimal(18,2)")
