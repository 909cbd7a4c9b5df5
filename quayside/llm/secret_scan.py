"""Finding credentials in texts through an inverted index of trigrams.

Each rule is a regular expression.  Its trigram query, derived from the expression itself, says which
three-letter strings a text must hold to match.  The index lists the documents of each such string;
only documents that the lists leave are searched.  A rule without mandatory trigrams searches all.
Everything here is Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op, _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.workspace import new_work_dir

#: Literal strings that a part of an expression may stand for before its trigrams are taken.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of credential: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: The three kinds every scan reports.  Runs of one class are matched only when long enough, which
#: leaves out the same matches as a later test of their length would.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
#: Credentials with a public fixed format.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("maps", "AIza[A-Za-z0-9_-]{35}"),
    Rule("payments", "[rs]k_live_[A-Za-z0-9]{16,}"),
)

#: A trigram query: any of these sets of trigrams has to be in the text, all of it.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])


def _simplest(sets) -> Query:
    """Without sets that a smaller one already covers."""
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _both(a: Query, b: Query) -> Query:
    return _simplest({x | y for x, y in product(a, b)})


def _trigrams(strings: set[str]) -> Query:
    return _simplest({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def _read(parts) -> tuple[set[str] | None, Query]:
    """The strings that a sequence of an expression's parts stands for, if few, and what it asks for."""
    strings, query, whole = {""}, ANYTHING, True
    for kind, value in parts:
        own, asked = _read_part(kind, value)
        if own is not None and len(strings) * len(own) <= MOST_STRINGS:
            strings = {a + b for a, b in product(strings, own)}
            continue
        query = _both(_both(query, _trigrams(strings)), asked)
        strings, whole = own or {""}, False
    return (strings, ANYTHING) if whole else (None, _both(query, _trigrams(strings)))


def _read_part(kind, value) -> tuple[set[str] | None, Query]:
    if kind is op.LITERAL:
        return {chr(value).lower()}, ANYTHING
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, ANYTHING
    if kind is op.SUBPATTERN:
        return _read(value[-1])
    if kind is op.BRANCH:
        own = [_read(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in own):
            return set().union(*(strings for strings, _ in own)), ANYTHING
        return None, _simplest({s for strings, query in own for s in (query if strings is None else _trigrams(strings))})
    if kind is op.MAX_REPEAT:
        least, most, inner = value
        strings, query = _read(inner)
        if most == 1 and strings is not None:
            return strings | ({""} if least == 0 else set()), ANYTHING
        return None, ANYTHING if least == 0 else query if strings is None else _trigrams(strings)
    return None, ANYTHING


def trigram_query(pattern: str) -> Query:
    """The sets of lower-case trigrams of which a text that matches ``pattern`` holds at least one whole."""
    strings, query = _read(regex_parser.parse(pattern))
    return query if strings is None else _trigrams(strings)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: ``(trigram, doc_id)`` for each text that holds it in either case."""
    lower = docs.select("doc_id", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``(doc_id, kinds)``: the documents in all lists of one of a kind's sets of trigrams."""
    asked = [(kind, n, trigram, len(own)) for kind, query in queries.items()
             for n, own in enumerate(sorted(query, key=sorted)) for trigram in sorted(own)]
    terms = index.sparkSession.createDataFrame(asked, "kind string, n int, trigram string, size int")
    return (index.join(F.broadcast(terms), "trigram")  # a row for each trigram of a rule
                 .groupBy("doc_id", "kind", "n", "size").agg(F.count_distinct("trigram").alias("held"))
                 .where("held = size").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _matches(rule: Rule, place: int) -> Column:
    """Every match with the characters between it and the one before."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split("text", rule.pattern, -1), F.length)
    own = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda m: F.struct(
        F.length(m).alias("size"), (F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least).alias("counts")))
    return F.zip_with(own, F.slice(between, 1, F.size(own)), lambda m, gap: F.struct(
        F.lit(place).alias("place"), gap.alias("gap"), m["size"].alias("size"), m["counts"].alias("counts")))


def spans(docs: DataFrame, rules: tuple[Rule, ...], all_rules: tuple[Rule, ...]) -> DataFrame:
    """``(doc_id, text_key, place, start, end)`` of all matches in ``docs``; a row's ``kinds``, if there,
    names the rules to try."""
    tried = lambda r: F.col("text").rlike(r.pattern) & (
        F.array_contains("kinds", r.kind) if "kinds" in docs.columns else F.lit(True))
    none = F.array().cast("array<struct<place:int,gap:int,size:int,counts:boolean>>")
    found = F.concat(*[F.when(tried(r), _matches(r, all_rules.index(r))).otherwise(none) for r in rules])
    each = docs.select("doc_id", _text_key().alias("text_key"), F.posexplode(found).alias("n", "match"))
    # Copies of a row have the same matches; those of one rule are added up in order.
    return each.distinct().select("doc_id", "text_key", "n", "match.*").withColumn("end", F.expr(
        "sum(bigint(gap) + size) OVER (PARTITION BY doc_id, text_key, place ORDER BY n)")).where("counts").select(
        "doc_id", "text_key", "place", (F.col("end") - F.col("size")).alias("start"), "end")


def _text_key() -> Column:
    return F.xxhash64("text")


def secrets(docs: DataFrame, more: tuple[Rule, ...] = MORE_RULES) -> DataFrame:
    """The credentials in every text of ``docs``, in code points with the end exclusive.

    ``spans`` lists ``kind:start:end`` by start, then in the order of the rules; ``base_spans`` those of
    the three base kinds, counted in ``n_assign``, ``n_access`` and ``n_hex``.  Matches of one kind don't
    overlap; those of different kinds may.

    A null or empty text holds none.  Repeated rows, and rows without an id, each give a row; other
    columns are ignored; an empty table gives an empty result.
    """
    spark, rules = docs.sparkSession, BASE_RULES + more
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    listed = tuple(r for r in rules if frozenset() not in queries[r.kind])
    queries = {r.kind: queries[r.kind] for r in listed}
    folder = new_work_dir(spark, "secrets")
    postings(docs, sorted({t for q in queries.values() for own in q for t in own})).write.parquet(f"{folder}/index")
    # As a table the candidates have a known size, by which Spark chooses how to join them.
    candidates(spark.read.parquet(f"{folder}/index"), queries).write.parquet(f"{folder}/candidates")
    to_search = spark.read.parquet(f"{folder}/candidates").withColumnRenamed("doc_id", "candidate")
    some = docs.join(to_search, F.col("doc_id").eqNullSafe(F.col("candidate")))
    found = spans(some, listed, rules).unionByName(spans(docs, tuple(r for r in rules if r not in listed), rules))

    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["place"] + 1), s["start"], s["end"])), ",")
    per_text = found.groupBy(F.col("doc_id").alias("own_id"), F.col("text_key").alias("own_key")).agg(
        F.sort_array(F.collect_list(F.struct("start", "place", "end"))).alias("all"))
    of_kind = lambda place: F.coalesce(F.size(F.filter("all", lambda s: s["place"] == place)), F.lit(0)).cast("long")
    base = F.filter("all", lambda s: s["place"] < len(BASE_RULES))
    keyed = docs.select("doc_id", _text_key().alias("text_key"))
    return keyed.join(per_text, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key")), "left").select(
        "doc_id", *[of_kind(k).alias(f"n_{r.kind}") for k, r in enumerate(BASE_RULES)],
        F.coalesce(named(base), F.lit("")).alias("base_spans"), F.coalesce(named(F.col("all")), F.lit("")).alias("spans"))
