"""Removing long passages that occur anywhere else in the corpus.

Every byte covered by a string of some length that also starts somewhere else
is removed; the length is a parameter.  Each such window of a text is represented by its anchor, the
short gram with the least hash within it.  Equal windows have equal anchors,
so the corpus is split by anchor and every part is decided on its own:

1. neighbouring windows that share an anchor form a snippet; snippets that
   occur again whole need no further look;
2. the others are cut into cells counted from their anchor, and a suffix array
   over the cells finds the stretches that stand in another snippet too;
3. the windows of those stretches are compared exactly.

Where very many snippets share an anchor, as around a frequent phrase, their
windows are first split by further anchors, found with other hashes.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.llm import words as W
from hydrostream.llm.storage import saved
from hydrostream.llm.suffix_array import suffix_array

LENGTH = 400
GRAM = 16
LEAST_LENGTH = 2 * GRAM
#: An anchor with more different snippets is split by further anchors.
SPLIT_KINDS = 256
#: Snippet bytes put into one suffix array; what must be compared stays together.
BATCH_BYTES = 4 << 20


def _cell(length: int) -> int:
    """Bytes of a cell, so that every window holds ten or more whole ones."""
    return max(1, length // 12)


def snippets(data: np.ndarray, hasher: W.SpanHasher, length: int = LENGTH):
    """(first window, last window, anchor place, anchor) of a text's snippets."""
    starts = np.arange(len(data) - GRAM + 1)
    grams = hasher(starts, starts + GRAM)
    # Order by 36 bits of the hash, then by place.
    least = W.running_least((grams >> np.uint64(28) << np.uint64(28)) | starts.astype(np.uint64), length - GRAM + 1)
    anchors = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    return first, np.append(first[1:], len(anchors)) - 1, anchors[first], grams[anchors[first]]


def _find(batches, length: int):
    """Snippets of all texts.  Texts of 256 MB and more are cut, windows are not."""
    for batch in batches:
        ids, rows = batch["doc_id"], []
        for row, data, offsets in W.pieces(batch["text"]):
            for d, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                for at in range(a, b - length + 1, (1 << 28) - length):
                    text = data[at:min(b, at + (1 << 28) - 1)]
                    hasher = W.SpanHasher(text)
                    first, last, place, anchor = snippets(text, hasher, length)
                    rows.append((np.full(len(first), row + d), first + at - a, last + at - a,
                                 place + at - a, anchor, hasher(first, last + length)))
        if rows:
            row, first, last, place, anchor, digest = map(np.concatenate, zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row)), *map(pa.array, (first, last, place)),
                 pa.array(anchor.view(np.int64)), pa.array(digest.view(np.int64))],
                ["doc_id", "first", "last", "place", "anchor", "digest"])


def split_snippet(text: np.ndarray, levels: int, length: int):
    """(first window, last window, anchor place, key) of the parts of one snippet.

    Each level adds another anchor to every window, the gram with the least
    value under a hash of its own.  Equal windows agree in all of them, so
    they stay together wherever they stand.
    """
    starts = np.arange(len(text) - GRAM + 1)
    grams = W.SpanHasher(text)(starts, starts + GRAM)
    keys, changes = np.uint64(0), np.zeros(len(text) - length + 1, bool)
    changes[0] = True
    for level in range(1, levels + 1):
        values = W.mix(grams + np.uint64(level)) >> np.uint64(28) << np.uint64(28)
        least = W.running_least(values | starts.astype(np.uint64), length - GRAM + 1)
        places = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
        keys = W.mix(keys + grams[places])
        changes[1:] |= places[1:] != places[:-1]
    first = np.flatnonzero(changes)
    return first, np.append(first[1:], len(changes)) - 1, places[first], keys[first]


def _texts_of(batches, length: int):
    """The bytes of the wanted snippets of each text, those of frequent anchors in parts.

    ``part`` keys what must be compared together; ``first`` and ``place``, the
    anchor's, count bytes of the snippet.
    """
    schema = pa.schema([("part", pa.int64()), ("anchor", pa.int64()), ("digest", pa.int64()), ("first", pa.int64()),
                        ("place", pa.int64()), ("whole", pa.bool_()), ("bytes", pa.binary())])
    for batch in batches:
        rows = []
        for text, wanted in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["wanted"].to_pylist()):
            for w in wanted:
                own = {name: w[name] for name in ("anchor", "digest", "whole")}
                snippet, place = text[w["first"]:w["last"] + length], w["place"] - w["first"]
                levels = -(-(w["kinds"] // SPLIT_KINDS).bit_length() // 2)
                if not levels:
                    rows.append(own | {"part": w["anchor"], "first": 0, "place": place, "bytes": snippet})
                    continue
                parts = split_snippet(np.frombuffer(snippet, np.uint8), levels, length)
                keys = W.mix(parts[3] + np.int64(w["anchor"]).view(np.uint64)).view(np.int64)
                rows += [own | {"part": key, "first": a, "place": at, "bytes": snippet[a:b + length]}
                         for a, b, at, key in zip(*(x.tolist() for x in (*parts[:3], keys)))]
        yield pa.RecordBatch.from_pylist(rows, schema)


def repeated_windows(texts: list[bytes], places: np.ndarray, anchors: np.ndarray,
                     length: int = LENGTH) -> list[np.ndarray]:
    """Which windows of each snippet also stand in another snippet.

    ``places`` has each snippet's anchor, counted from its first byte.
    """
    cell_bytes = _cell(length)
    cells_within = (length - cell_bytes + 1) // cell_bytes
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    bases = np.cumsum(sizes) - sizes
    hasher = W.SpanHasher(data)
    origins = places % cell_bytes
    counts = (sizes - origins) // cell_bytes
    owner = np.repeat(np.arange(len(texts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    cells = bases[owner] + origins[owner] + number * cell_bytes
    _, ranks = np.unique(hasher(cells, cells + cell_bytes), return_inverse=True)
    # A symbol of its own ends each snippet, so that no match runs past one.
    slots = np.arange(len(owner)) + owner
    symbols = np.full(len(owner) + len(texts), -1, np.int64)
    symbols[slots] = ranks
    symbols[symbols < 0] = -1 - np.arange(len(texts))
    order = suffix_array(symbols)
    padded = np.append(symbols, np.full(cells_within, np.iinfo(np.int64).min))
    same = np.ones(len(order) - 1, bool)
    for k in range(cells_within):
        same &= padded[order[1:] + k] == padded[order[:-1] + k]
    matched = np.zeros(len(symbols), bool)
    matched[order[1:][same]] = matched[order[:-1][same]] = True

    # A window's first whole cell must start a match; then compare it exactly.
    windows = sizes - length + 1
    of = np.repeat(np.arange(len(texts)), windows)
    offset = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    cell = -(-(offset - origins[of]) // cell_bytes)
    first_slots = np.cumsum(counts) - counts + np.arange(len(texts))
    open_ = np.flatnonzero(matched[first_slots[of] + cell])
    starts = bases[of[open_]] + offset[open_]
    _, where, times = np.unique(hasher(starts, starts + length) ^ W.mix(anchors[of[open_]].view(np.uint64)),
                                return_inverse=True, return_counts=True)
    found = np.zeros(len(of), bool)
    found[open_[times[where] > 1]] = True
    return np.split(found, np.cumsum(windows)[:-1])


def _ranges(flags: np.ndarray, length: int, base: int) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"from": base + a, "to": base + b + length - 1} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]


def _compare(batches, length: int):
    """Repeated byte ranges of each snippet, for whole groups of one ``part``."""
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("ranges", pa.list_(
        pa.struct([("from", pa.int64()), ("to", pa.int64())])))])

    def decided(rows):
        flags = repeated_windows([r["bytes"] for r in rows],
                                 np.array([r["place"] - r["first"] for r in rows]),
                                 np.array([r["part"] for r in rows]), length)
        return pa.RecordBatch.from_pylist(
            [{"anchor": r["anchor"], "digest": r["digest"], "ranges": _ranges(f, length, r["first"])}
             for r, f in zip(rows, flags) if not r["whole"] and f.any()], schema)

    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > BATCH_BYTES and row["part"] != held[-1]["part"]:
                yield decided(held)
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield decided(held)


def repeated_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, ranges) of the texts that hold repeated strings of ``length`` bytes.

    Ranges (from, to) count bytes of the UTF-8 text and may overlap.
    """
    if length < LEAST_LENGTH:
        raise ValueError(f"repeated strings must have {LEAST_LENGTH} bytes or more")
    texts = documents.select("doc_id", "text")
    found = saved(texts.where(F.octet_length("text") >= length).mapInArrow(
        partial(_find, length=length),
        "doc_id long, first long, last long, place long, anchor long, digest long"), "snippets")
    distinct = found.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "first", "last", "place")).alias("at"))
    anchors = distinct.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("kinds"), F.sum("times").alias("total")).where("total > 1")
    distinct = saved(distinct.join(anchors.drop("total"), "anchor").select(
        "anchor", "digest", "kinds", (F.col("times") > 1).alias("whole"), "at"), "repeated-anchors")
    wanted = distinct.where("kinds > 1").groupBy("at.doc_id").agg(F.collect_list(F.struct(
        "anchor", "digest", "at.first", "at.last", "at.place", "whole", "kinds")).alias("wanted"))
    parts = texts.join(wanted, "doc_id").mapInArrow(
        partial(_texts_of, length=length), "part long, anchor long, digest long, first long, place long, "
                                           "whole boolean, bytes binary")
    partly = parts.repartition("part").sortWithinPartitions("part").mapInArrow(
        partial(_compare, length=length), "anchor long, digest long, ranges array<struct<from: long, to: long>>")
    decided = saved(distinct.where("whole").select(
        "anchor", "digest", F.lit(None).cast("array<struct<from: long, to: long>>").alias("ranges")).union(
        partly), "decided")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), (
        F.col("last") - F.col("first") + length).alias("to")))
    return found.join(decided, ["anchor", "digest"]).select("doc_id", F.transform(
        F.coalesce("ranges", whole), lambda r: F.struct(
            (r["from"] + F.col("first")).alias("from"), (r["to"] + F.col("first")).alias("to"))
    ).alias("ranges")).groupBy("doc_id").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _merged(ranges: list[dict] | None) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted((r["from"], r["to"]) for r in ranges or ()):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _kept(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(b for _, b in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(a for a, _ in spans), len(text)]))


def removal_report(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every document.

    A window that starts elsewhere in the same text counts as well, overlaps
    included.  Null texts are empty, shorter ones than a window stay whole,
    and other columns are ignored.  doc_id must be unique and not null.
    """
    def report(batches):
        for batch in batches:
            rows = []
            for name, text, ranges in zip(batch["doc_id"].to_pylist(),
                                          batch["text"].cast(pa.binary()).to_pylist(),
                                          batch["ranges"].to_pylist()):
                text, spans = text or b"", _merged(ranges)
                rows.append((name, len(text), sum(b - a for a, b in spans), len(spans),
                             hashlib.sha256(_kept(text, spans)).hexdigest()))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 4 + [pa.string()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return documents.select("doc_id", "text").join(
        repeated_ranges(documents, length), "doc_id", "left").mapInArrow(
        report, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, all columns kept, with repeated bytes cut out of their texts.

    Characters cut in half are dropped.  A text that consists of repeats alone
    becomes empty; nothing else changes.
    """
    place = documents.columns.index("text")

    def cut(batches):
        for batch in batches:
            texts = [t if t is None or not r else _kept(t, _merged(r)).decode(errors="ignore").encode()
                     for t, r in zip(batch["text"].cast(pa.binary()).to_pylist(), batch.column(-1).to_pylist())]
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    ranges = repeated_ranges(documents, length).withColumnsRenamed({"doc_id": "_repeats_of", "ranges": "_ranges"})
    joined = documents.join(ranges, documents.doc_id == ranges["_repeats_of"], "left").drop("_repeats_of")
    return joined.mapInArrow(cut, documents.schema)
