"""Packing documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared lengths, which is what attention within documents computes).  Long
pieces are placed first; each goes to the open sequence that can take it under
every capacity and is left with the smallest weighted residual.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.llm.storage import saved
from hydrostream.llm.tokens import ids_crc32, text_encoder

#: Pieces packed together on average; more pieces make more groups.
GROUP_PIECES = 20_000
#: Weight of each capacity, in the order tokens, documents, attention cost.
WEIGHTS = (1.0, 0.01, 0.01)


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every piece of every document.

    A document is its ids and ``end_id``; a null text is empty.  Only
    documents above the capacity are cut, such that all pieces but the first
    are full.
    """
    def cut(batches):
        encoder = text_encoder(tokenizer, end_id)
        for batch in batches:
            names, row = batch["doc_id"].to_pylist(), 0
            for ids, bounds in encoder.encode(batch["text"]):
                rows = []
                for name, first, end in zip(names[row:], bounds[:-1].tolist(), bounds[1:].tolist()):
                    cuts = [first, *range(first + (end - first - 1) % capacity + 1, end + 1, capacity)]
                    rows += [(name, k, a - first, b - a, ids_crc32(ids[a:b]))
                             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                row += len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacities: np.ndarray,
             weights=WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first, under all three capacities.

    A piece that no bin can ever hold still gets a bin of its own.
    """
    order = np.argsort(-lengths, kind="stable")
    demands = np.stack([lengths, np.ones_like(lengths), lengths ** 2]) / capacities[:, None]
    scales = np.array(weights)
    least = demands[:, order[-1]] if len(order) else None
    bins, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free, numbers = np.empty((3, len(lengths))), np.empty(len(lengths), np.int64)
    opened = used = 0
    slack = 1e-9
    filled = np.zeros(len(lengths), np.int64)
    for item in order.tolist():
        left = free[:, :opened] - demands[:, item, None]
        norms = np.where((left >= -slack).all(axis=0), scales @ (left * left), np.inf)
        place = int(norms.argmin()) if opened else -1
        if place < 0 or norms[place] == np.inf:
            place, opened = opened, opened + 1
            free[:, place], numbers[place] = 1, used
            used += 1
        number = numbers[place]
        bins[item], offsets[item] = number, filled[number]
        filled[number] += lengths[item]
        free[:, place] -= demands[:, item]
        if (free[:, place] < least - slack).any():  # nothing fits any more
            opened -= 1
            free[:, place], numbers[place] = free[:, opened], numbers[opened]
    return bins, offsets


def packed(pieces: DataFrame, capacity: int, *, most_documents: int | None = None,
           most_cost: int | None = None) -> DataFrame:
    """The pieces with sequence_id and their offset in that sequence.

    ``pieces`` needs a length of at least 1 and at most ``capacity``; other
    columns are kept.  By default tokens alone limit a sequence.  Pieces are
    dealt evenly into groups of bounded size, each packed by one task, so a
    sequence is left partly empty only at the end of a group.
    """
    capacities = np.array([capacity, most_documents or capacity, most_cost or capacity ** 2], float)
    pieces = saved(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    schema = pieces.drop("_row").schema.add("sequence_id", "long").add("offset", "long")

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("_row")
        bins, offsets = best_fit(table["length"].to_numpy(), capacities)
        group = table["_group"][0].as_py()
        return table.drop_columns(["_row", "_group"]).append_column(
            "sequence_id", pa.array(bins + (group << 32))).append_column("offset", pa.array(offsets))

    return pieces.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups))).groupBy(
        "_group").applyInArrow(pack, schema)
