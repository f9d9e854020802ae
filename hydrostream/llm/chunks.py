"""Substring deduplication by content-defined chunks.

A gear hash rolls over each text; a chunk ends where the hash is the least
within ``REACH`` bytes on either side.  Cuts thus depend on nearby bytes alone,
and text inserted elsewhere does not shift them.  Chunks are compared by
digest: the first in doc_id order stays, later ones are repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.llm import words as W
from hydrostream.llm.storage import saved

REACH = 24
#: Neighbouring repeats must add up to so many bytes, or be a whole text; shorter ones are chance.
LEAST_REPEAT = 100

_GEAR = (W.mix(np.arange(1000, 1256, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte: the sum of the last 32 bytes' codes, each shifted by its age."""
    out = _GEAR[data]
    for age in (1, 2, 4, 8, 16):
        shifted = out[:-age] << np.uint32(age)
        out = out.copy()
        out[age:] += shifted
    return out


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """One past the last byte of every chunk of a text."""
    n, width = len(data), 2 * REACH + 1
    if n <= width:
        return np.array([n] if n else [], np.int64)
    # Equal hashes are ordered by place, so that every stretch has one least.
    keys = (gear_hash(data).astype(np.uint64) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    cuts = np.flatnonzero(W.running_least(keys, width) == keys[REACH:n - REACH]) + REACH + 1
    return np.append(cuts, n)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, start, length and first_doc_id of every repeated stretch.

    start and length count bytes of the UTF-8 text; first_doc_id is the
    document in which the stretch's first chunk stays.  A stretch that is a
    whole text counts however short it is.  Documents without
    repeats, null and empty texts give no rows.  Needs doc_id (unique, not
    null) and text.
    """
    def cut(batches):
        for batch in batches:
            rows = []
            for row, data, offsets in W.pieces(batch["text"]):
                hasher = W.SpanHasher(data)
                for d, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    ends = chunk_ends(data[a:b])
                    starts = np.concatenate([[0], ends[:-1]])[:len(ends)].astype(np.int64)
                    rows.append((np.full(len(ends), row + d), starts, ends, ends == b - a,
                                 hasher(starts + a, ends + a)))
            if rows:
                row, starts, ends, last, digests = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(row)), pa.array(starts), pa.array(ends), pa.array(last),
                     pa.array(digests.view(np.int64))], ["doc_id", "start", "end", "last", "digest"])

    chunks = saved(documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, end long, last boolean, digest long"), "chunks")
    # Joined, not ranked within each digest: a join can split a very common chunk over tasks.
    first = chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count(
        F.lit(1)).alias("times")).where("times > 1").drop("times")
    repeats = chunks.join(first, "digest").where(
        (F.col("first.doc_id") != F.col("doc_id")) | (F.col("first.start") != F.col("start")))
    in_text = Window.partitionBy("doc_id").orderBy("start")
    joined = F.coalesce(F.lag("end").over(in_text) == F.col("start"), F.lit(False))
    return repeats.withColumn("_new", (~joined).cast("long")).withColumn(
        "_run", F.sum("_new").over(in_text)).groupBy("doc_id", "_run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"),
        F.max("last").alias("last"), F.min_by("first.doc_id", "start").alias("first_doc_id")).where(
        (F.col("end") - F.col("start") >= LEAST_REPEAT) | ((F.col("start") == 0) & F.col("last"))).select(
        "doc_id", "start", (F.col("end") - F.col("start")).alias("length"), "first_doc_id")
