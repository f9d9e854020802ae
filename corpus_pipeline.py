"""From landed documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the
folder of the landed tables.  Stages are written as Parquet and read again, so
a stage can be looked at, and repeated, on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hydrostream.llm import mixing, near_duplicates, packing, quality, repeated_text
from hydrostream.llm.storage import saved
from hydrostream.llm.tokens import default_tokenizer

SEQUENCE_TOKENS = 2048
#: Shorter than nearly every stretch of 50 words.
PASSAGE_BYTES = 250


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or unlike trusted ones."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.good_documents(docs, quality.fit_ratio_model(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of some fifty words and more that occur more than once."""
    return repeated_text.without_repeats(docs, PASSAGE_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights."""
    return mixing.mixed_documents(docs, mixing.falling_and_rising)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return packing.packed(
        packing.token_pieces(docs, default_tokenizer(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; gives the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
