"""Hard negatives for contrastive training: rows of another label that score
almost as high as an anchor's positives.

An anchor's positives are the best-scoring rows of its own label.  For each of
them the best-scoring rows of other labels are wanted within a window that
ends at the positive's own score.  The windows of one anchor overlap, but their
upper limits cut the scores into slots that don't.  So one pass keeps the best
few rows of every slot, in each block first and then over all blocks, and
merging the slots from a limit downwards answers the window below it.  What is
kept per anchor is bounded by the number of positives, not by that of rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.llm.storage import saved

POSITIVES = 5
NEGATIVES = 5
#: Rows and anchors are dealt into blocks of about so many; one task scores a pair of blocks.
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 512
LARGEST_EXACT = 1 << 53


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows with a label and a vector of finite components."""
    return vectors.where("label is not null and embedding is not null").where(F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))


def _packed(rows: DataFrame, block: str, prefix: str = "") -> DataFrame:
    """One row per block and vector length, each column of its rows as a list."""
    columns = [c for c in rows.columns if c not in (block, "embedding")]
    gathered = rows.groupBy(block, F.size("embedding").alias("width")).agg(
        F.collect_list(F.struct(*columns, "embedding")).alias("rows"))
    return gathered.select(block, "width", *(F.col(f"rows.{c}").alias(prefix + c) for c in columns),
                           F.flatten("rows.embedding").alias(prefix + "values"))


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, by floating point where that is exact."""
    most = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if most < LARGEST_EXACT:
        return (anchors.astype(np.float64) @ rows.astype(np.float64).T).astype(np.int64)
    return anchors @ rows.T


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > 4 * count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        above = np.flatnonzero(scores > least)
        ties = np.flatnonzero(scores == least)
        if len(ties) > count:
            ties = ties[np.argpartition(ids[ties], count)[:count]]
        places = np.concatenate([above, ties])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _searched(pairs: DataFrame, pick: Callable, count: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score) of the best ``count`` rows of each slot ``pick`` gives."""
    def search(batches):
        for batch in batches:
            found = [np.empty((0, 4), np.int64)]
            for row in range(batch.num_rows):
                part = {name: batch[name][row].values for name in ("vec_id", "label", "values", "anchor_vec_id",
                                                                   "anchor_label", "anchor_values", "anchor_limits")}
                limits = part.pop("anchor_limits").to_pylist()
                part = {name: values.to_numpy() for name, values in part.items()}
                ids, anchors = part["vec_id"], part["anchor_vec_id"]
                scores = _scores(part["anchor_values"].reshape(len(anchors), -1),
                                 part["values"].reshape(len(ids), -1))
                for k, anchor in enumerate(anchors):
                    same = part["label"] == part["anchor_label"][k]
                    for slot, places in pick(scores[k], same, ids != anchor, limits[k]):
                        best = places[_best(scores[k][places], ids[places], count)]
                        found.append(np.stack([np.full(len(best), anchor), np.full(len(best), slot),
                                               ids[best], scores[k][best]], axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in np.concatenate(found).T], ["anchor_id", "slot", "vec_id", "score"])

    return pairs.mapInArrow(search, "anchor_id long, slot long, vec_id long, score long")


def _ranked(rows: DataFrame, groups: list[str], count: int) -> DataFrame:
    """The best ``count`` rows of each group with their ``rank``, highest score first."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, *, positives: int = POSITIVES,
                        negatives: int = NEGATIVES, least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``vectors`` has vec_id (unique, not null), label and embedding, a list of
    whole numbers; ``anchors`` says which rows are anchors.  The score is the
    inner product, which must fit a long; equal scores are ordered by vec_id.
    A positive's negatives score between ``least_percent`` of its score and
    all of it.  Rows without a label or with an unusable vector take no part, and
    neither do pairs of vectors of different lengths.  An anchor without
    positives, or a positive without negatives, has no row.
    """
    rows = saved(usable_rows(vectors).select(
        "vec_id", F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<long>").alias("embedding"), anchors.alias("is_anchor")), "labelled-vectors")
    sizes = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anchor").alias("anchors")).first()
    blocks, groups = sizes["n"] // BLOCK_ROWS + 1, sizes["anchors"] // BLOCK_ANCHORS + 1
    place = F.xxhash64("vec_id")
    blocked = saved(_packed(rows.drop("is_anchor").withColumn(
        "block", F.pmod(place, F.lit(blocks))), "block"), "vector-blocks")

    def searched(asked: DataFrame, pick: Callable, count: int) -> DataFrame:
        """Every group of the anchors in ``asked`` against every block of rows."""
        packed = _packed(asked.withColumn("group", F.pmod(place, F.lit(groups))), "group", "anchor_")
        pairs = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(
            blocked, ["block", "width"]).repartition("group", "block")
        return _searched(pairs, pick, count)

    def same_label(scores, same, other, limits):
        yield 0, np.flatnonzero(same & other)

    asked = rows.where("is_anchor").drop("is_anchor")
    best = _ranked(searched(asked.withColumn("limits", F.array().cast("array<long>")), same_label, positives),
                   ["anchor_id"], positives)
    found = saved(best.select("anchor_id", F.col("vec_id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")

    def other_labels(scores, same, other, limits):
        # Slot k: scores up to the k-th limit and above the next one.
        slots = len(limits) - np.searchsorted(np.sort(limits), scores)
        for slot in range(1, len(limits) + 1):
            yield slot, np.flatnonzero(~same & (slots == slot))

    limits = found.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("limits"))
    limited = asked.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    slots = _ranked(searched(limited, other_labels, negatives), ["anchor_id", "slot"], negatives).drop("rank")
    # The window below a positive's score starts in its own slot and runs on through the later ones.
    below = found.join(slots, "anchor_id").where("score <= positive_score")
    return _ranked(below, ["anchor_id", "positive_id"], negatives).where(
        100 * F.col("score") >= least_percent * F.col("positive_score")).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
