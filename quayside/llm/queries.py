"""The corpus jobs over whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.alignment import token_links
from quayside.llm.byte_repeats import without_repeated_bytes
from quayside.llm.filter_audit import filter_interactions
from quayside.llm.languages import identified
from quayside.llm.main_text import main_text
from quayside.llm.mixing import mixed
from quayside.llm.near_copies import near_copy_groups
from quayside.llm.neighbours import nearest
from quayside.llm.packing import packed
from quayside.llm.secret_scan import secrets
from quayside.llm.word_repeats import without_repeated_words
from quayside.workspace import load_table


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    return without_repeated_bytes(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without 50-word windows of earlier documents."""
    return without_repeated_words(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    return near_copy_groups(load_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a fifth of the documents is held out from learning."""
    docs = load_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return identified(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return main_text(load_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = load_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's draw for a mixture with tempered shares of sources, languages and kinds of text."""
    return mixed(load_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2048 tokens."""
    return packed(load_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each document."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_links(load_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                       os.path.join(folder, "piece_bpe_32k.model"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of applying them."""
    return filter_interactions(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels"))


def found_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the base kinds, and all places."""
    return secrets(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
