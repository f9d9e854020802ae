"""The corpus operators over landed tables, with production parameters.

Each function takes the session and the folder that holds the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrostream.llm import (chunks, language_model, licenses, mixing, near_duplicates, neighbours,
                             packing, quality, repeated_text, token_files)
from hydrostream.llm.tokens import default_tokenizer
from hydrostream.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def weighted_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources by weights 5, 2 and 1 takes from each document."""
    return mixing.mixing_report(_table(spark, tables_dir, "documents"), mixing.falling_and_rising)


def repeated_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of each document whose chunks occur in an earlier place."""
    return chunks.repeated_spans(_table(spark, tables_dir, "documents"))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices found in each document."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vec_id."""
    return neighbours.nearest_neighbours(
        _table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document in freshly written token files."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return token_files.read_token_files(spark, path, digests=True)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), default_tokenizer(), 2048)
    return packing.packed(pieces, 2048)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without passages that occur elsewhere."""
    return repeated_text.removal_report(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition counts, likelihood-ratio score and verdict of each document."""
    documents = _table(spark, tables_dir, "documents")
    model = quality.fit_ratio_model(documents, _table(spark, tables_dir, "labels"))
    return quality.quality_report(documents, model)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents sharing 85 % of their three-word shingles."""
    return near_duplicates.near_duplicates(
        _table(spark, tables_dir, "documents"), shingle_words=3, percent=85)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every text; a seventh of them are held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_documents(_table(spark, tables_dir, "documents"), held_out)
