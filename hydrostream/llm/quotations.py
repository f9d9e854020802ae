"""Conversations rebuilt from messages that quote one another.

Lines that begin with ``>`` are quotations, one level per ``>``.  What a
message quotes at the first level is what its parent wrote, and what it quotes
at the second is what the parent quoted.  Quotations are normalised, hashed and
joined to the messages that wrote them; following parents leads to the message
that began the conversation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostream.llm.storage import saved

_MARKS = r"^(\s*>)+"
_LINK = ["message_id", "kind", "parent_id", "hash", "part"]


def _normal(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def quote_levels(text: Column) -> Column:
    """Each line of a text as (level, body)."""
    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 0)
        return F.struct(F.regexp_count(marks, F.lit(">")).alias("level"), F.when(
            marks == "", line).otherwise(F.regexp_replace(line, _MARKS + " ?", "")).alias("body"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), parsed)


def _at(level: int) -> Column:
    """What stands at a level, lines joined."""
    return F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == level),
                                    lambda x: x["body"]), "\n")


def _keys(written: Column, quoted: Column) -> Column:
    """What can be matched of a passage: with its quotation, whole, or by line."""
    whole, lines = _normal(written), F.transform(F.split(written, "\n"), _normal)

    def key(kind: int, *of: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), *of).alias("hash"))

    each = F.transform(F.array_distinct(F.filter(lines, lambda x: x != "")), lambda x: key(1, x))
    return F.when(whole == "", F.array().cast("array<struct<kind:int,hash:bigint>>")).otherwise(
        F.concat(F.array(key(3, whole, _normal(quoted)), key(2, whole)), each))


def _nearest_writers(batches):
    """Each quotation with the last writer before it, from rows in order of hash and message.

    A range of rows may begin within a hash.  Quotations that then have no
    writer in their range keep their hash, and every range ends with a row
    without message_id that names the last writer of its last hash.
    """
    part = TaskContext.get().partitionId()
    hash_, writer, opening = None, None, True  # of the last row so far; whether it has the range's first hash
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, ids = batch["hash"].to_numpy(), batch["message_id"].to_numpy()
        writes = batch["kind"].to_numpy() == 0
        at = np.arange(len(ids))
        new = np.concatenate([[hash_ is not None and hashes[0] != hash_], hashes[1:] != hashes[:-1]])
        begun = np.maximum.accumulate(np.where(new, at, -1))
        last = np.maximum.accumulate(np.where(writes, at, -1))
        known = (last >= 0) & (last >= begun)
        parents = np.where(known, ids[last], 0)
        if writer is not None:
            parents = np.where(~known & (begun < 0), writer, parents)
            known |= begun < 0
        pending = ~known & (begun < 0) & opening
        hash_, writer = hashes[-1], parents[-1] if known[-1] else None
        opening = opening and begun[-1] < 0
        rows = np.flatnonzero(~writes & (known | pending))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[rows]), batch["kind"].take(pa.array(rows)), pa.array(parents[rows], mask=~known[rows]),
             pa.array(hashes[rows], mask=known[rows]), pa.array(np.full(len(rows), part, np.int32))], _LINK)
    if writer is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([0], pa.int32()), pa.array([writer], pa.int64()),
             pa.array([hash_], pa.int64()), pa.array([part], pa.int32())], _LINK)


def latest_writers(quotes: DataFrame, writers: DataFrame) -> DataFrame:
    """message_id, kind and parent_id: who last wrote each quoted hash before the message.

    Rows are dealt into ranges of hash and message, so one that very many
    messages share fills several ranges; its last writer is carried on from
    range to range.
    """
    # Of one message, quotations come before what it writes: nobody quotes themselves.
    rows = quotes.select("hash", "message_id", "kind").union(
        writers.select("hash", "message_id", F.lit(0).alias("kind")))
    found = saved(rows.repartitionByRange("hash", "message_id").sortWithinPartitions(
        "hash", "message_id", F.desc("kind")).mapInArrow(
        _nearest_writers, "message_id long, kind int, parent_id long, hash long, part int"), "writers")
    pending = found.where("parent_id is null").drop("parent_id")
    ends = found.where("message_id is null").select("hash", "parent_id", F.col("part").alias("ended"))
    carried = pending.select("hash", "part").distinct().join(F.broadcast(ends), "hash").where(
        "ended < part").groupBy("part").agg(F.max("parent_id").alias("parent_id"))
    return found.where("message_id is not null and parent_id is not null").select(
        "message_id", "kind", "parent_id").union(
        pending.join(F.broadcast(carried), "part").select("message_id", "kind", "parent_id"))


def linked_messages(messages: DataFrame) -> DataFrame:
    """conversation_id, depth, message_id, parent_id and text, in reply order.

    ``messages`` has message_id (unique, not null, growing with time) and
    text.  Quotations are taken out of the texts.  A message's parent is the
    earlier one that wrote what it quotes: by the quotation together with what
    that quotes in turn, else by the whole quotation, else by most lines.
    Where several messages wrote the same, the latest before the quotation
    counts, so copies of a conversation stay apart.  A message that quotes
    nothing known begins a conversation (parent_id null, depth 0); a null text
    is empty.
    """
    parsed = saved(messages.select("message_id", quote_levels(F.col("text")).alias("lines")).select(
        "message_id", _at(0).alias("text"), _at(1).alias("quoted"), _at(2).alias("before")).select(
        "message_id", "text", _keys(F.col("text"), F.col("quoted")).alias("writes"),
        _keys(F.col("quoted"), F.col("before")).alias("quotes")), "quotations")

    def keys(of: str) -> DataFrame:
        return parsed.select("message_id", F.explode(of).alias("key")).select("message_id", "key.kind", "key.hash")

    parents = latest_writers(keys("quotes"), keys("writes")).groupBy(
        "message_id", "kind", "parent_id").count().groupBy("message_id").agg(
        F.max_by("parent_id", F.struct("kind", "count", "parent_id")).alias("parent_id"))
    linked = saved(parsed.select("message_id", "text").join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.trim("text").alias("text")), "linked")

    # Every step doubles how far up a message looks, until it sees a beginning.
    above = linked.select("message_id", F.coalesce("parent_id", "message_id").alias("top"),
                          F.col("parent_id").isNotNull().cast("int").alias("depth"),
                          F.col("parent_id").isNull().alias("done"))
    while True:
        above = saved(above, "ancestors")
        if above.where("not done").isEmpty():
            break
        higher = above.select(F.col("message_id").alias("top"), F.col("top").alias("_top"),
                              F.col("depth").alias("_depth"), F.col("done").alias("_done"))
        above = above.where("done").union(above.where("not done").join(higher, "top").select(
            "message_id", F.col("_top").alias("top"), (F.col("depth") + F.col("_depth")).alias("depth"),
            F.col("_done").alias("done")))
    return linked.join(above, "message_id").select(
        F.col("top").alias("conversation_id"), "depth", "message_id", "parent_id", "text").orderBy(
        "conversation_id", "depth", "message_id")
