"""Approximate nearest neighbours by multi-index hashing.

Rotations learned on a sample turn each vector into a binary code.  Codes are
cut into substrings, each with an index of its own: a code within Hamming
radius r of the query has at least one of m substrings within r / m, so probing
the substring indexes to that distance finds every code within the radius.
What is found is ranked by the original vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_VECTORS = 10_000
ROTATIONS = 2
SUBSTRING_BITS = 13
#: Share of the sample's true neighbours that the radius must take in.
SHARE_WITHIN = 0.98
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096

_BIT_COUNTS = np.array([bin(k).count("1") for k in range(1 << SUBSTRING_BITS)], np.uint8)


@dataclass
class Codes:
    """How vectors become codes: their greatest norm, rotations and the radius."""

    norm: float
    rotations: np.ndarray
    radius: int = 0

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        """Substrings of each vector's code.

        One more dimension evens out the vectors' norms, so that the largest
        inner product is the smallest angle.
        """
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        vectors = vectors / (norms if queries else self.norm)
        rest = np.sqrt(np.maximum(0, 1 - (vectors ** 2).sum(axis=1, keepdims=True)))
        bits = np.hstack([vectors, 0 * rest if queries else rest]) @ self.rotations > 0
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % SUBSTRING_BITS)))
        return bits.reshape(len(bits), -1, SUBSTRING_BITS) @ (1 << np.arange(SUBSTRING_BITS))


def _rotation(vectors: np.ndarray, seed: int) -> np.ndarray:
    """An orthogonal matrix that brings the vectors close to their own signs."""
    size = vectors.shape[1]
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(30):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ turn))
        turn = left @ right
    return turn


def fit_codes(sample: np.ndarray, norm: float, nearest: int) -> Codes:
    """Learn the codes, and the radius that holds the sample's true neighbours."""
    rest = np.sqrt(np.maximum(0, 1 - (sample ** 2).sum(axis=1, keepdims=True) / norm ** 2))
    raised = np.hstack([sample / norm, rest])
    codes = Codes(norm, np.hstack([_rotation(raised, k) for k in range(ROTATIONS)]))
    queries = sample[:200]
    order = np.argsort(-(queries @ sample.T), axis=1)[:, :nearest + 1]
    found = codes.of(sample)[order] ^ codes.of(queries, queries=True)[:, None]
    codes.radius = int(np.quantile(_BIT_COUNTS[found].sum(axis=2, dtype=int), SHARE_WITHIN, method="higher"))
    return codes


class SubstringIndex:
    """The vectors of a block, listed by the value of each substring."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        self.lists = []
        for values in codes.T:
            order = np.argsort(values, kind="stable")
            known, counts = np.unique(values, return_counts=True)
            self.lists.append((order, known, counts))

    def within(self, code: np.ndarray) -> np.ndarray:
        """Rows whose code lies within the radius of the given one."""
        found = np.zeros(len(self.codes), bool)
        for part, (order, known, counts) in zip(code, self.lists):
            near = _BIT_COUNTS[known ^ part] <= self.radius // len(code)
            found[order[np.repeat(near, counts)]] = True
        rows = np.flatnonzero(found)
        return rows[_BIT_COUNTS[self.codes[rows] ^ code].sum(axis=1, dtype=int) <= self.radius]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: Column, nearest: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of each query's nearest vectors.

    ``vectors`` has vec_id (unique, not null) and embedding; ``queries`` says
    which rows are queries.  score is the inner product in double precision;
    equal scores are ranked by vec_id, and a query never finds itself.
    Vectors that are null, zero, hold null or non-finite components or differ
    in length from most take no part.  Every other vector is indexed.

    Vectors and queries are dealt into blocks of bounded size, and each pair of
    blocks is searched by one task.
    """
    schema = "query_id long, rank int, vec_id long, score double"
    rows = vectors.where(_usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("is_query"))
    sizes = rows.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("is_query"), 1)).alias("queries"),
        F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))).alias("norm")).orderBy(
        F.desc("n"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("embedding") == sizes["size"])
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    codes = fit_codes(np.stack(sample["embedding"]), sizes["norm"], nearest)

    blocks, groups = sizes["n"] // BLOCK_VECTORS + 1, sizes["queries"] // BLOCK_QUERIES + 1
    own = F.xxhash64("vec_id")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = rows.select("vec_id", "embedding", F.pmod(own, F.lit(blocks)).cast("int").alias("block"),
                          every(groups).alias("group"))
    asked = rows.where("is_query").select("vec_id", "embedding", every(blocks).alias("block"),
                                          F.pmod(own, F.lit(groups)).cast("int").alias("group"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            own_vectors, ids = np.stack(right["embedding"]), right["vec_id"].to_numpy()
            index = SubstringIndex(codes.of(own_vectors), codes.radius)
            vectors = np.stack(left["embedding"])
            for name, vector, code in zip(left["vec_id"], vectors, codes.of(vectors, queries=True)):
                found = index.within(code)
                found = found[ids[found] != name]
                if len(found) < nearest:  # too few within the radius: take the whole block
                    found = np.flatnonzero(ids != name)
                scores = np.einsum("ij,j->i", own_vectors[found], vector)
                best = np.lexsort((ids[found], -scores))[:nearest]
                out.append(pd.DataFrame({"query_id": name, "vec_id": ids[found[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = asked.groupBy("group", "block").cogroup(indexed.groupBy("group", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")
