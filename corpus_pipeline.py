"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes every
stage's result as Parquet in the session's shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.byte_repeats import without_repeated_bytes
from quayside.llm.mixing import mixed
from quayside.llm.near_copies import near_copy_groups
from quayside.llm.packing import packed
from quayside.llm.perplexity import quality
from quayside.workspace import load_table, new_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    kept = quality(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    kept = near_copy_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the byte strings that earlier ones hold; characters that a cut parts go whole."""
    left = without_repeated_bytes(docs, whole_characters=True).select("doc_id", F.col("kept").cast("string").alias("text"))
    return (docs.select("doc_id", "lang", "source").join(left, "doc_id")
                .withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS))


def mix_to_targets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample with tempered shares of sources, languages and kinds of text."""
    chosen = mixed(docs).where("chosen").select("doc_id")
    return docs.join(chosen.hint("shuffle_hash"), "doc_id", "left_semi").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of ``<tables_dir>/documents.parquet``.

    Rows without an id can't be told apart and go in the first stage, as do null texts, which fail
    the quality rules.  Of rows with the same id one stays.  Columns beside those of documents are
    left behind, and an empty table gives no sequences.
    """
    docs, folder = load_table(spark, tables_dir, "documents"), new_work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
