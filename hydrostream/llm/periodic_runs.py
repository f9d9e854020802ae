"""Runs of words that repeat at a fixed distance, as stuck generators write them.

A run is a stretch of words in which every word equals the one a period
earlier, long enough to count and not to be extended either way.  Squares, two
copies in a row, betray it.  They are caught over blocks whose length is a
power of two: once such a block of words is complete, a catcher compares it
with what is appended behind it, at every distance of its own class.  A square
caught this way is followed word by word in both directions, and squares that
grow into the same stretch are merged into one run with the shortest period.

All blocks of one length are handled together, so a text of n words takes
about n log n steps in numpy however it repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostream.llm import words as W

LEAST_WORDS = 24
#: Fewer copies than three could slip between the catchers' blocks.
LEAST_COPIES = 3
RUNS = "array<struct<start: long, length: long, period: long>>"


class _Comparer:
    """Equality of stretches of a symbol sequence, by hashes of running sums."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        self.size = n
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * W.powers(n), out=self.sums[1:])
        self.inverse = W.powers(n + 1, W.BASE_INVERSE)

    def blocks(self, length: int) -> np.ndarray:
        """Hash of the stretch of ``length`` symbols from every place on."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[:self.size - length + 1]

    def _stretch(self, start: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.inverse[start]

    def ahead(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols from ``left`` on equal those from ``right`` on (left < right)."""
        same = np.zeros(len(left), np.int64)
        for k in range(int(self.size).bit_length() - 1, -1, -1):
            fits = np.flatnonzero(right + same + (1 << k) <= self.size)
            a, b = left[fits] + same[fits], right[fits] + same[fits]
            same[fits[self._stretch(a, 1 << k) == self._stretch(b, 1 << k)]] += 1 << k
        return same

    def behind(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many symbols before ``left`` equal those before ``right``."""
        same = np.zeros(len(left), np.int64)
        for k in range(int(self.size).bit_length() - 1, -1, -1):
            fits = np.flatnonzero(left - same >= 1 << k)
            a, b = left[fits] - same[fits] - (1 << k), right[fits] - same[fits] - (1 << k)
            same[fits[self._stretch(a, 1 << k) == self._stretch(b, 1 << k)]] += 1 << k
        return same


def _caught(comparer: _Comparer, least_words: int, least_copies: int):
    """(block start, distance) at which completed blocks occur again, by block length."""
    n = comparer.size
    # The shortest block also watches the distances below its own length.
    size = 1 << max(0, int(least_words / 3 + 0.5).bit_length() - 1)
    first = True
    while size * least_copies <= n:
        hashes = comparer.blocks(size)
        starts = np.arange(0, len(hashes), size)
        if first:
            for distance in range(1, size):
                fits = starts[starts + distance < len(hashes)]
                found = fits[hashes[fits] == hashes[fits + distance]]
                yield found, np.full(len(found), distance)
        # Distances from one block length to two: the places of the next block.
        later = np.zeros(-(-len(hashes) // size) * size, np.uint64)
        later[:len(hashes)] = hashes
        same = later.reshape(-1, size)[1:] == hashes[starts][:-1, None]
        block, offset = np.nonzero(same)
        inside = (block + 1) * size + offset < len(hashes)
        yield block[inside] * size, size + offset[inside]
        size, first = 2 * size, False


def find_runs(symbols: np.ndarray, least_words: int = LEAST_WORDS,
              least_copies: int = LEAST_COPIES) -> np.ndarray:
    """(start, length, period) of all runs, ordered by start, then period.

    A run has at least ``least_words`` symbols and ``least_copies`` periods, of
    which three or more must be asked for; its period is the smallest it has.
    """
    if least_copies < 3:
        raise ValueError("runs of fewer than three copies can't be found by this search")
    if len(symbols) < max(least_words, least_copies):
        return np.empty((0, 3), np.int64)
    comparer, found = _Comparer(symbols), []
    for place, distance in _caught(comparer, least_words, least_copies):
        if len(place):
            start = place - comparer.behind(place, place + distance)
            end = place + distance + comparer.ahead(place, place + distance)
            long = end - start >= np.maximum(least_words, least_copies * distance)
            found.append(np.stack([start, end - start, distance], axis=1)[long])
    if not found:
        return np.empty((0, 3), np.int64)
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    shortest = np.ones(len(rows), bool)
    shortest[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    rows = rows[shortest]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words joined by one space; of each run only its first period stays."""
    words = text.split()
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(documents: DataFrame, least_words: int = LEAST_WORDS,
                  least_copies: int = LEAST_COPIES) -> DataFrame:
    """doc_id, ``runs`` and the ``collapsed`` text of every document.

    Words are runs of anything but ASCII white space, numbered from 0, and
    compared exactly.  ``runs`` has start, length and period of each run,
    by start, then period.  ``collapsed`` joins the words by single spaces and
    leaves out what a run repeats after its first period.  A null text has no
    words and an empty collapsed text.  Other columns are ignored, and repeated
    rows are treated alike.
    """
    def collapse(batches):
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            runs, collapsed = [], []
            for row, data, offsets in W.pieces(batch["text"]):
                words = W.find_words(data, offsets)
                # A symbol of its own after each text keeps runs within it.
                places = np.arange(len(words.starts)) + words.documents
                symbols = np.empty(len(places) + len(words.counts), np.uint64)
                symbols[words.bounds[1:] + np.arange(len(words.counts))] = W.mix(
                    np.arange(1, len(words.counts) + 1, dtype=np.uint64))
                symbols[places] = W.SpanHasher(data)(words.starts, words.ends)
                rows = find_runs(symbols, least_words, least_copies)
                firsts = words.bounds[:-1] + np.arange(len(words.counts))
                owners = np.searchsorted(firsts, rows[:, 0], side="right") - 1
                rows[:, 0] -= firsts[owners]
                edges = np.searchsorted(owners, np.arange(len(words.counts) + 1))
                for k in range(len(words.counts)):
                    own = rows[edges[k]:edges[k + 1]]
                    runs.append([dict(zip(("start", "length", "period"), r)) for r in own.tolist()])
                    collapsed.append(_collapsed(texts[row + k] or b"", own))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"],
                 pa.array(runs, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", "text").mapInArrow(
        collapse, f"doc_id long, runs {RUNS}, collapsed string")


def _more_copies(a: Column, b: Column) -> Column:
    """Order of two runs: more copies first, then the earlier start, then the shorter period."""
    copies = b["length"] * a["period"] - a["length"] * b["period"]
    order = F.when(copies != 0, copies).when(
        a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
    return F.signum(order).cast("int")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most copies, and digests.

    doc_id, n_runs; start, length, period and exponent_milli (1000 times length
    over period, rounded down) of the run with most copies, null without one;
    SHA-256 of all runs, written ``start,length,period`` on a line each, and of
    the collapsed text.
    """
    found = collapse_runs(documents)
    best = F.get(F.array_sort("runs", _more_copies), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
