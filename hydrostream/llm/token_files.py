"""Token ids in binary files: frequent ids take one byte.

A file holds blocks of consecutive documents, in ascending doc_id order.
Within a block every id is replaced by its rank in the block's frequency
order, and ranks are stored in one to four bytes.  The byte counts stand apart
from the data, four to a control byte, so that a reader finds all lengths with
one table lookup and never branches on the data.  Each block carries its rank
table and can be read on its own.

Blocks are rows of Parquet files, which Spark can write to any shared storage
and commits as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.llm.tokens import ids_crc32, text_encoder

BLOCK_IDS = 1 << 20

FORMAT = ("part int, before long, doc_ids array<long>, lengths array<long>, "
          "ranking binary, control binary, data binary")

#: Byte counts of the four values that each control byte describes.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranking, control, data) of an array of ids below 2**32."""
    known, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(known), np.uint32)
    rank[order] = np.arange(len(known))
    values = rank[place].astype("<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    kept = np.arange(4) <= extra[:, None]
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[:len(ids)] = extra
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    return (known[order].astype("<u4").tobytes(), control.tobytes(),
            values.view(np.uint8).reshape(-1, 4)[kept].tobytes())


def decode_ids(ranking: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``encode_ids`` stored."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    padded = np.frombuffer(data + bytes(3), np.uint8).astype(np.uint32)
    values = padded[starts]
    for k in (1, 2, 3):
        values |= padded[starts + k] << np.uint32(8 * k)
    return np.frombuffer(ranking, "<u4")[values & MASKS[lengths]]


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, add ``end_id`` and write the ids in doc_id order.

    A null text is empty and gives the end id alone.  Rows with a null doc_id
    come first; rows that share a doc_id stand next to one another.
    """
    def blocks(batches):
        encoder = text_encoder(tokenizer, end_id)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids, held = [], [], [], 0

        def block():
            joined = np.concatenate(ids)
            return pa.RecordBatch.from_pylist(
                [dict(zip(("part", "before", "doc_ids", "lengths", "ranking", "control", "data"),
                          (part, before, doc_ids, lengths, *encode_ids(joined))))],
                pa.schema([("part", pa.int32()), ("before", pa.int64()),
                           ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                           ("ranking", pa.binary()), ("control", pa.binary()), ("data", pa.binary())]))

        for batch in batches:
            names, row = batch["doc_id"].to_pylist(), 0
            for found, bounds in encoder.encode(batch["text"]):
                doc_ids += names[row:row + len(bounds) - 1]
                lengths += np.diff(bounds).tolist()
                ids.append(found)
                row, held = row + len(bounds) - 1, held + len(found)
                if held >= BLOCK_IDS:
                    yield block()
                    before += held
                    doc_ids, lengths, ids, held = [], [], [], 0
        if held:
            yield block()

    documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id").mapInArrow(blocks, FORMAT).write.parquet(path)


def read_token_files(spark, path: str, digests: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files.

    ``start`` counts the ids of all documents before it.  With ``digests``
    ids_crc32 takes the place of the ids themselves.
    """
    files = spark.read.schema(FORMAT).parquet(path)
    # One row per file: its number of ids decides where the next file starts.
    sizes = files.groupBy("part").agg(F.max(F.col("before") + F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("size")).orderBy("part").collect()
    first, firsts = 0, {}
    for r in sizes:
        firsts[r.part], first = first, first + r.size

    def documents(batches):
        for batch in batches:
            for block in batch.to_pylist():
                lengths = np.array(block["lengths"])
                ends = np.cumsum(lengths)
                ids = decode_ids(block["ranking"], block["control"], block["data"], int(ends[-1]))
                starts = ends - lengths
                if digests:
                    last = pa.array([ids_crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(
                        pa.array(np.append(starts, ends[-1]), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"], pa.int64()),
                     pa.array(starts + firsts[block["part"]] + block["before"]), pa.array(lengths), last],
                    ["doc_id", "start", "n_tokens", "ids_crc32" if digests else "ids"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, " + (
        "ids_crc32 long" if digests else "ids array<int>"))
