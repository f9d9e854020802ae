"""Mixing sources to target weights that change over the course of training.

Each source has a weight schedule over training time 0 to 1.  Its integral
decides how many words the source gives to the whole mix; the running
integral says how many it has given by any time.  Inverting that demand turns
a document's place in its source into its training position, and a range sort
by position puts the documents of all sources in training order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
#: A source's row takes about 10 KB; up to so many sources are sent to every task.
BROADCAST_SOURCES = 1000
#: A source's documents are laid out by hash, in so many bits' worth of segments.
SEGMENT_BITS = 10
MOST_REPEATS = 3.0

Schedule = Sequence[tuple[float, float]]


def word_count(text: str = "text") -> Column:
    """Runs of anything but ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def integral(schedule: Schedule) -> float:
    """Area under a piecewise linear schedule of (time, weight) knots."""
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def share_out(total: float, weights: Mapping, limits: Mapping) -> dict:
    """Split ``total`` by weight; what exceeds a limit is shared again by weight."""
    found, left = {}, dict(weights)
    while left:
        rest, whole = total - sum(found.values()), sum(left.values())
        over = [k for k, w in left.items() if not whole or rest * w / whole > limits[k]]
        if not over:
            return found | {k: rest * w / whole for k, w in left.items()}
        for k in over:
            found[k] = float(limits[k]) if left.pop(k) or whole else 0.0
    return found


def _place() -> tuple[Column, Column]:
    """A document's segment in its source, and its place within that segment."""
    h = F.xxhash64("doc_id", F.lit("mix"))
    within = F.shiftrightunsigned(F.shiftleft(h, SEGMENT_BITS), 11) / F.lit(2.0 ** 53)
    return F.shiftrightunsigned(h, 64 - SEGMENT_BITS).cast("int"), within


def _sent(sources: DataFrame, count: int) -> DataFrame:
    return F.broadcast(sources) if count <= BROADCAST_SOURCES else sources


def _cuts(documents: DataFrame, words: Column, parts: list[tuple]) -> dict:
    """Where in its last segment each source stops giving a copy more.

    ``parts`` has (source, segment, rest): the segment that a source's target
    ends in, and how many of its words are still wanted.  Documents are taken
    in the order of their places while their middle lies within the rest,
    which brings the source as near to its target as whole documents can.
    """
    segment, within = _place()
    wanted = documents.sparkSession.createDataFrame(parts, "source string, segment int, rest double")
    wanted = _sent(wanted, len(parts)).alias("w")
    rows = documents.select("source", "doc_id", words.alias("size"), segment.alias("segment"), within.alias("within"))
    until = F.sum("size").over(Window.partitionBy("r.source").orderBy("within", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("size") / 2
    taken = rows.alias("r").join(wanted, F.col("r.source").eqNullSafe(F.col("w.source")) & (
        F.col("r.segment") == F.col("w.segment"))).select(
        "r.source", "within", (until < F.col("rest")).alias("taken"))
    return {x.source: x.cut for x in taken.where("taken").groupBy("source").agg(
        F.max("within").alias("cut")).collect()}


def plan_sources(documents: DataFrame, schedules) -> DataFrame:
    """One row per source: its size, its target, where its segments begin and where it stops.

    A document's size is its number of words, or ``size`` where there is no
    text.  ``schedules`` maps the source names, in code point order with null last,
    to a schedule each.  The driver sees one row per source and segment, so
    the bound is the number of sources a mix names, not that of documents.
    """
    segment, _ = _place()
    words = F.col("size") if "text" not in documents.columns else word_count()
    rows = documents.groupBy("source", segment.alias("segment")).agg(
        F.sum(words).alias("size")).groupBy("source").agg(
        F.map_from_entries(F.collect_list(F.struct("segment", "size"))).alias("sizes")).collect()
    sizes = {r.source: r.sizes for r in rows}
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    schedules = schedules(names)
    totals = {s: sum(sizes[s].values()) for s in names}
    targets = share_out(float(sum(totals.values())), {s: integral(schedules[s]) for s in names},
                        {s: MOST_REPEATS * totals[s] for s in names})
    full, last, parts = {}, {}, []
    for s in names:
        full[s], rest = divmod(targets[s], totals[s]) if totals[s] else (0, 0.0)
        last[s], before = 0, 0
        while rest > before + sizes[s].get(last[s], 0):
            before += sizes[s].get(last[s], 0)
            last[s] += 1
        parts.append((s, last[s], float(rest - before)))
    cuts = _cuts(documents, words, parts) if parts else {}
    out = []
    for s in names:
        starts, knots, area = [0], [], 0.0
        for k in range(1 << SEGMENT_BITS):
            starts.append(starts[-1] + sizes[s].get(k, 0))
        for (t0, w0), (t1, w1) in zip(schedules[s], schedules[s][1:]):
            knots.append((float(t0), area, float(w0), (w1 - w0) / (t1 - t0)))
            area += (t1 - t0) * (w0 + w1) / 2
        out.append((s, totals[s], targets[s], starts, knots, area, int(full[s]), last[s], cuts.get(s, -1.0)))
    sources = documents.sparkSession.createDataFrame(
        out, "source string, source_size long, target double, starts array<long>, "
             "knots array<struct<time double, area double, weight double, slope double>>, area double, "
             "full int, last int, cut double")
    return _sent(sources, len(out))


def training_plan(documents: DataFrame, schedules) -> DataFrame:
    """Every document as ``document``, with source_size, target and ``positions``.

    ``positions`` has the training time of each copy the mix takes, none for
    a document left out.  A source whose target is r times its size gives each
    document floor(r) times, and some of them, first by a hash of doc_id,
    once more.  Sources take part by their number of words; null is a source
    of its own, and a source without words is left out.  The same rows give
    the same plan, whatever their order or partitioning.
    """
    sources = plan_sources(documents, schedules)
    segment, within = _place()
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"),
                            segment.alias("segment"), within.alias("within")).alias("d").join(
        sources.alias("s"), F.col("document.source").eqNullSafe(F.col("s.source")))
    start = F.element_at("s.starts", F.col("segment") + 1)
    place = start + F.col("within") * (F.element_at("s.starts", F.col("segment") + 2) - start)
    more = (F.col("segment") < F.col("s.last")) | (
        (F.col("segment") == F.col("s.last")) & (F.col("within") <= F.col("s.cut")))
    passes = F.when(F.col("s.source_size") > 0, F.col("s.full") + more.cast("int")).otherwise(0)

    def time_of(copy: Column) -> Column:
        area = F.least(F.lit(1.0), (place + copy * F.col("s.source_size")) / F.col("s.target")) * F.col("s.area")
        knot = F.element_at(F.filter("s.knots", lambda k: k["area"] <= area), -1)
        rest = area - knot["area"]
        root = F.sqrt(F.greatest(F.lit(0.0), knot["weight"] ** 2 + 2 * knot["slope"] * rest))
        return F.when(rest <= 0, knot["time"]).otherwise(
            knot["time"] + 2 * rest / (knot["weight"] + root))

    copies = F.when(passes > 0, F.sequence(F.lit(0), (passes - 1).cast("int"))).otherwise(
        F.array().cast("array<int>"))
    return rows.select("document", "s.source_size", "s.target", F.transform(copies, time_of).alias("positions"))


def mixing_report(documents: DataFrame, schedules) -> DataFrame:
    """doc_id, size, source_size, target, taken and positions, in training order.

    ``taken`` is the number of words the mix takes from the document, copies
    counted.  Documents left out come last.
    """
    sizes = saved(documents.select("doc_id", "source", word_count().alias("size")), "sizes")
    return training_plan(sizes, schedules).select(
        "document.doc_id", "document.size", "source_size", "target",
        (F.col("document.size") * F.size("positions")).alias("taken"), "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mixed_documents(documents: DataFrame, schedules) -> DataFrame:
    """The documents the mix takes, once per copy, in training order."""
    return training_plan(documents, schedules).select(
        "document", F.explode("positions").alias("position")).orderBy("position", "document.doc_id").select("document.*")


def falling_and_rising(names: list) -> dict:
    """Weights 5, 2, 1 in turn: heavy sources early in training, light ones late."""
    turns = ([(0.0, 7.5), (1.0, 2.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 0.5), (1.0, 1.5)])
    return {name: turns[k % 3] for k, name in enumerate(names)}
