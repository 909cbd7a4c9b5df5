"""Mixing documents to target shares of sources, languages and topics.

Token counts per combination of source, language and topic form a table whose weights are raked:
scaled in turn until each marginal has its target share of the tokens to be drawn, while no
combination gives more than it has.  A document is then drawn with the probability that its
combination calls for.  All of it is DataFrame work; the table of
combinations stays distributed too, as sources may be many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.workspace import cut_lineage

MARGINS = ("source", "lang", "topic")
#: Raking stops when no share is off by more than this fraction of itself or the shares no longer
#: move by more (targets beyond what a group has are never met), or after so many rounds.
TOLERANCE, ROUNDS, ROUNDS_AT_ONCE = 0.01, 40, 4
#: A share's target is its natural share to this power, so that large groups give way to small ones.
TEMPER = 0.7
#: The share of all tokens that is drawn.
KEEP = 0.8


def text_topic(text: Column) -> Column:
    """What kind of page a text is, told by its marks: listing, data, notes or prose."""
    text = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(text), F.lit(1))
    share = lambda marks: (F.length(text) - F.length(F.translate(text, marks, ""))) / n
    return (F.when(share("#*$%&|<>{}=") > 0.02, "listing").when(share("0123456789@") > 0.04, "data")
             .when(n < 400, "notes").otherwise("prose"))


def tempered_targets(cells: DataFrame, margin: str, power: float = TEMPER) -> DataFrame:
    """``(value, target)``: each value's share of the tokens to a power, scaled to sum to 1."""
    shares = cells.groupBy(F.col(margin).alias("value")).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    return shares.withColumn("target", F.col("target") / F.lit(shares.agg(F.sum("target")).first()[0] or 1.0))


def raked(cells: DataFrame, targets: dict[str, DataFrame], keep: float) -> DataFrame:
    """``cells`` with ``weight``: tokens to draw, whose marginals have the targets' shares.

    The weights add up to the share ``keep`` of all tokens, unless groups have too few for that.
    ``cells`` holds ``source``, ``lang``, ``topic`` (none null) and ``tokens``.  Values that a
    target lacks get the share 0.
    """
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for margin in MARGINS:
        cells = cells.join(targets[margin].select(F.col("value").alias(margin), F.col("target").alias(f"to_{margin}")),
                           margin, "left").na.fill(0.0, [f"to_{margin}"])
    cells = cut_lineage(cells)
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    before = float("inf")
    for _ in range(0, ROUNDS, ROUNDS_AT_ONCE):
        for _ in range(ROUNDS_AT_ONCE):
            for margin in MARGINS:
                now = F.sum("weight").over(Window.partitionBy(margin))
                cells = cells.withColumn("weight", F.when(now > 0, F.least(
                    F.col("tokens"), F.col("weight") * F.col(f"to_{margin}") * budget / now)).otherwise(0.0))
        cells = cut_lineage(cells)
        # The last margin was just met; the others tell how far the table is from settling.
        off = max(cells.groupBy(m).agg((F.sum("weight") / budget).alias("now"), F.first(f"to_{m}").alias("to"))
                       .agg(F.max(F.abs(F.col("now") - F.col("to")) / F.greatest("to", F.lit(1e-9)))).first()[0] or 0
                  for m in MARGINS[:-1]) if budget else 0
        if off <= TOLERANCE or abs(before - off) <= TOLERANCE * off:
            break
        before = off
    return cells.select(*MARGINS, "tokens", "weight")


def mixed(docs: DataFrame, targets: dict[str, DataFrame] | None = None, topic: Column | None = None,
          keep: float = KEEP, seed: int = 42) -> DataFrame:
    """``(doc_id, source, lang, topic, tokens, probability, chosen)`` for every row of ``docs``.

    ``targets`` has a table ``(value, target)`` for ``source``, ``lang`` and ``topic``; by default
    natural shares are tempered.  ``topic`` defaults to the kind of text.  Tokens are words, and
    ``keep`` is the share of them to draw; a group that has too few for its target is drawn whole.
    A draw depends on the seed and ``doc_id`` alone, so a repeated row has the
    same fate.

    Null sources and languages count as ``unknown``.  Texts without words weigh nothing and share
    their group's probability, which is ``keep`` where no text has words.  Other columns are ignored; an empty table gives an empty result.
    """
    unknown = lambda c: F.coalesce(F.col(c), F.lit("unknown")).alias(c)
    rows = cut_lineage(docs.select(
        "doc_id", unknown("source"), unknown("lang"), (text_topic(F.col("text")) if topic is None else topic).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens")))
    cells = cut_lineage(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")))
    rate = F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")).otherwise(F.lit(keep))
    rates = raked(cells, targets or {m: tempered_targets(cells, m) for m in MARGINS}, keep).select(
        *MARGINS, rate.alias("probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (rows.join(rates, [*MARGINS], "left")
                .select("doc_id", *MARGINS, "tokens", "probability", (draw < F.col("probability")).alias("chosen")))
