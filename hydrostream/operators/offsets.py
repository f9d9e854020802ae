"""Consumer group positions: lag per partition and the records left to read.

A group's position in a log partition is the offset of its latest commit
(greatest commit time, then greatest offset).  Log partitions are few, so
joining raw records to positions on the partition alone would leave a
handful of huge tasks.  Lag is therefore counted from a histogram of the log
over blocks of offsets: whole blocks past a position are summed from the
histogram, and only the one block a position falls in is read row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.sources.logs import distinct_records

APP_GROUP = "flow-balance-app"
# Offsets per histogram block.
BLOCK = 1 << 14


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per (group, topic, partition); repeated rows count once."""
    latest = commits.dropDuplicates().groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("commit_time", "committed_offset")).alias("_c"))
    return latest.select("group_id", "topic", "partition",
                         F.col("_c.committed_offset").alias("committed_offset"),
                         F.col("_c.commit_time").alias("commit_time"))


def group_positions(commits: DataFrame, topic: str, group_id: str = APP_GROUP) -> DataFrame:
    """(partition, position) of one group in one topic."""
    latest = latest_commits(commits.where(
        (F.col("group_id") == group_id) & (F.col("topic") == topic)))
    return latest.select("partition", F.col("committed_offset").alias("position"))


def with_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Log rows tagged with their partition's position (0 when none).

    Positions hold one row per partition of one log, which a cluster keeps to
    some thousands, so they are always broadcast.
    """
    return log.join(F.broadcast(positions), "partition", "left").withColumn(
        "position", F.coalesce(F.col("position"), F.lit(0)))


def records_from_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's position, one row per record."""
    tagged = with_positions(log, positions)
    rows = tagged.where(F.col("seq") >= F.col("position"))
    return distinct_records(rows.select("partition", "seq", "key", "value", "arrival"))


def records_before_positions(log: DataFrame, positions: DataFrame) -> DataFrame:
    """Rows before their partition's position (copies kept, as landed)."""
    tagged = with_positions(log, positions)
    return tagged.where(F.col("seq") < F.col("position")).select(*log.columns)


def consumer_lag(commits: DataFrame, logs: dict[str, DataFrame], block: int = BLOCK) -> DataFrame:
    """Committed position, log end and pending records per (group, topic, partition).

    ``logs`` maps a topic name to its log.  Topics naming no log get null
    end and pending.
    """
    latest = latest_commits(commits)
    ends, hists, rows = [], [], []
    for topic, log in logs.items():
        recs = distinct_records(log.select("partition", "seq"))
        tagged = recs.select(F.lit(topic).alias("topic"), "partition", "seq",
                             F.floor(F.col("seq") / F.lit(block)).cast("bigint").alias("_blk"))
        rows.append(tagged)
        hist = tagged.groupBy("topic", "partition", "_blk").agg(
            F.count(F.lit(1)).alias("_cnt"), F.max("seq").alias("_max"))
        hists.append(hist)
    hist = hists[0]
    for h in hists[1:]:
        hist = hist.unionByName(h)
    record_rows = rows[0]
    for r in rows[1:]:
        record_rows = record_rows.unionByName(r)
    ends = hist.groupBy("topic", "partition").agg((F.max("_max") + 1).alias("end_offset"))

    pos = latest.select("group_id", "topic", "partition", "committed_offset",
                        F.floor(F.col("committed_offset") / F.lit(block)).cast("bigint")
                        .alias("_pblk"))
    whole = pos.join(hist, ["topic", "partition"]).where(F.col("_blk") > F.col("_pblk")) \
        .groupBy("group_id", "topic", "partition").agg(F.sum("_cnt").alias("_whole"))
    # Equi-join on the block too: each commit meets only the rows of its block.
    in_block = (pos.withColumnRenamed("_pblk", "_blk")
                .join(record_rows, ["topic", "partition", "_blk"])
                .where(F.col("seq") >= F.col("committed_offset"))
                .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("_part")))
    known = F.col("topic").isin(list(logs))
    out = (latest.join(ends, ["topic", "partition"], "left")
           .join(whole, ["group_id", "topic", "partition"], "left")
           .join(in_block, ["group_id", "topic", "partition"], "left"))
    pending = F.when(known, F.coalesce("_whole", F.lit(0)) + F.coalesce("_part", F.lit(0)))
    return out.select("group_id", "topic", "partition", "committed_offset", "commit_time",
                      F.col("end_offset").cast("bigint").alias("end_offset"),
                      pending.cast("bigint").alias("pending"))
