"""Near-duplicate documents: MinHash signatures joined within a Hamming radius.

A document's set holds its distinct word shingles.  Its signature has 64
MinHash values cut to 16 bits each; two sets of similarity s differ in a
position with probability 1 - s.  The signature positions are split into
chunks such that, by the pigeonhole principle, two signatures within the
radius have a chunk with at most one differing position.  Every document is
therefore indexed once per position, under its chunk without that position:
all pairs within the radius meet under some key.

Pairs that meet are confirmed on the full sets.  With the default radius of 21
a pair at similarity 0.85 lies outside it with probability 1e-4, and a pair at
0.9 with probability 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hydrostream.llm import words as W
from hydrostream.llm.storage import saved
from hydrostream.operators.components import connected_components

POSITIONS = 64
RADIUS = 21
#: One differing position per chunk is allowed for, so chunks = (RADIUS + 1) / 2.
CHUNKS = np.array_split(np.arange(POSITIONS), (RADIUS + 2) // 2)

_RANDOM = np.random.default_rng(20260301)
_SHIFTS = _RANDOM.integers(0, 1 << 32, POSITIONS, np.uint32)
_FACTORS = _RANDOM.integers(0, 1 << 31, POSITIONS, np.uint32) * np.uint32(2) + np.uint32(1)
LONG_BITS = 2048
_LONG_SHIFTS = _RANDOM.integers(0, 1 << 32, (LONG_BITS // 128, 128), np.uint32)
_LONG_FACTORS = _RANDOM.integers(0, 1 << 31, (LONG_BITS // 128, 128), np.uint32) * np.uint32(2) + np.uint32(1)
_SALTS = _RANDOM.integers(0, 1 << 63, (2, POSITIONS), np.int64).astype(np.uint64)


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes, after lower-casing A-Z.

    A text with fewer than ``length`` words has its whole word sequence as
    its one shingle; a text without words has none.
    """
    for _, data, offsets in W.pieces(column):
        data = W.LOWER[data]
        words = W.find_words(data, offsets)
        hashes = W.SpanHasher(data)(words.starts, words.ends)
        for first, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            yield np.unique(W.shingle_hashes(hashes[first:end], min(length, end - first))) \
                if end > first else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of 64 hash functions over a set, cut to 16 bits."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.array([((low ^ shift) * factor).min() for shift, factor in zip(_SHIFTS, _FACTORS)],
                    np.uint32).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature a key per position: its chunk without that position."""
    terms = W.mix((signatures.astype(np.uint64) + np.uint64(1)) * (_SALTS[0] | np.uint64(1)))
    sums = np.concatenate([np.repeat(terms[:, c].sum(axis=1, keepdims=True), len(c), axis=1)
                           for c in CHUNKS], axis=1)
    return W.mix(sums - terms + _SALTS[1])


def _features(length: int):
    def run(batches):
        for batch in batches:
            sizes, digests, signatures = [], [], []
            for s in shingle_sets(batch["text"], length):
                sizes.append(len(s))
                digests.append(W.mix(s).sum().tobytes() + W.mix(s ^ _SALTS[0, 0]).sum().tobytes()
                               if len(s) else None)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "digest", "signature"])
    return run


def _keys(batches):
    for batch in batches:
        if not batch.num_rows:
            continue
        signatures = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint16)
        keys = chunk_keys(signatures.reshape(-1, POSITIONS)).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch["doc_id"].to_numpy(), POSITIONS)), pa.array(keys.ravel())],
            ["doc_id", "key"])


def _sets(length: int):
    def run(batches):
        for batch in batches:
            found = list(shingle_sets(batch["text"], length))
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate([*found, np.empty(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                ["doc_id", "shingles"])
    return run


def long_signature(shingles: np.ndarray) -> np.ndarray:
    """One bit of the least value of each of 2048 hash functions, as 32 integers."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.concatenate([((low ^ shifts[:, None]) * factors[:, None]).min(axis=1)
                            for shifts, factors in zip(_LONG_SHIFTS, _LONG_FACTORS)])
    # The least values' own lowest bits depend on their shingles alone, not on the function.
    return np.packbits(W.mix(least.astype(np.uint64)) >> np.uint64(63) == 1).view(np.int64)


def _long_signatures(batches):
    for batch in batches:
        found = [long_signature(np.array(s, np.int64).view(np.uint64)).tolist()
                 for s in batch["shingles"].to_numpy(zero_copy_only=False)]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "signature"])


def long_radius(percent: int) -> int:
    """Differing bits that a pair at the similarity exceeds once in 30,000 times."""
    share = (1 - percent / 100) / 2
    return int(LONG_BITS * share + 4 * (LONG_BITS * share * (1 - share)) ** 0.5)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    both = F.size(F.array_intersect("sa", "sb"))
    return pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b").where(
        100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select("a", "b")


def central_pairs(members: DataFrame) -> DataFrame:
    """Each document with the most central ones it meets.

    Central documents meet the most others, as the original of many edited
    copies does, so a comparison with them links most of a large group.  Every
    document gets two partners at most, those it meets under most keys.
    """
    central = members.groupBy("key").agg(
        F.max(F.struct("reach", (-F.col("doc_id")).alias("least"))).alias("central"))
    met = members.join(central, "key").withColumn("partner", -F.col("central.least")).where(
        "partner != doc_id").groupBy(
        "doc_id", "partner").count()
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("count"), "partner"))
    return met.withColumn("place", place).where("place <= 2").select(
        F.least("doc_id", "partner").alias("a"), F.greatest("doc_id", "partner").alias("b")).distinct()


def open_pairs(members: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs that meet across components and may still be linked.

    A shingle that no other of these documents has cannot be common to a pair.
    What is left of a set bounds every intersection, and rules out the heavily
    edited members of a large group at once.  Other pairs are left out only if
    longer signatures lie too far apart for the similarity.  Similar documents
    meet under many keys; a pair is made under the least of them alone.
    """
    split = members.groupBy("key").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    found = saved(members.join(split.select("key"), "key", "left_semi"), "open-members")
    shingles = sets.join(found.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", F.explode("shingles").alias("shingle"))
    own = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("holders")).where(
        "holders = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("own"))
    able = saved(found.select("doc_id", "component").distinct().join(
        signatures.select("doc_id", "n_shingles"), "doc_id").join(own, "doc_id", "left").withColumn(
        "common", F.col("n_shingles") - F.coalesce("own", F.lit(0))).where(
        100 * F.col("common") >= percent * F.col("n_shingles")), "able-documents")
    long = sets.join(able.select("doc_id"), "doc_id", "left_semi").mapInArrow(
        _long_signatures, "doc_id long, signature array<long>")
    keys = found.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))  # one per position at most
    found = saved(found.select("key", "doc_id").join(
        able.drop("own").join(long, "doc_id").join(keys, "doc_id"), "doc_id"), "able-members")
    a, b = (found.select("key", *(F.col(c).alias(f"{c}_{side}") for c in found.columns if c != "key"))
            for side in "ab")
    differing = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda n, x: n + x)
    common = F.least("common_a", "common_b")
    return a.join(b, "key").where(
        (F.col("component_a") < F.col("component_b"))
        & (100 * common >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b") - common))
        & (differing <= long_radius(percent))
        & (F.col("key") == F.array_min(F.array_intersect("keys_a", "keys_b")))).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))


def near_duplicates(documents: DataFrame, *, shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their shingle sets have at least ``percent`` of
    their union in common; component_id is the least doc_id reachable over
    links, and ``kept`` marks that document.  Needs doc_id (unique, not null)
    and text; other columns are ignored.  A null text, or one without words,
    has an empty set and is linked with nothing.

    Copies with equal sets are reduced to one document first, so a large group
    of copies costs one row from then on.  Where many documents meet, they are
    first compared with the most central ones; only documents that are then
    still in different components are compared with one another, so a group of
    linked documents is never expanded into its pairs.
    """
    texts = documents.select("doc_id", "text")
    features = saved(texts.mapInArrow(
        _features(shingle_words), "doc_id long, n_shingles long, digest binary, signature binary"),
        "signatures")
    classes = saved(features.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min("signature").alias("signature")), "equal-sets")
    signatures = classes.withColumnRenamed("first_id", "doc_id")

    keyed = signatures.select("doc_id", "signature").mapInArrow(_keys, "doc_id long, key long")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    members = saved(keyed.join(shared, "key"), "members")
    reach = members.groupBy("doc_id").agg(F.sum("met").alias("reach"))
    sets = saved(texts.join(reach, "doc_id", "left_semi").mapInArrow(
        _sets(shingle_words), "doc_id long, shingles array<long>"), "shingle-sets")
    members = saved(members.join(reach, "doc_id").drop("met"), "reaching-members")

    links = saved(confirmed(central_pairs(members), sets, percent), "links")
    placed = members.join(connected_components(links).withColumnRenamed("node", "doc_id"),
                          "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    rest = saved(open_pairs(placed, signatures, sets, percent), "open-pairs")
    groups = connected_components(links.union(confirmed(rest, sets, percent)))

    classes = classes.join(groups, classes.first_id == groups.node, "left").select(
        "digest", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return features.drop("signature").join(classes, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def without_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """The documents, all columns kept, with one of each near-duplicate group."""
    dropped = near_duplicates(documents, **options).where("not kept").select(
        F.col("doc_id").alias("_dropped"))
    return documents.join(dropped, documents.doc_id == dropped["_dropped"], "left_anti")
