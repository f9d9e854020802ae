"""Quality rules: repetition counts and an n-gram likelihood ratio.

The likelihood ratio compares two multinomials over hashed words and word
pairs: one of trusted documents, one of the whole corpus.  A document that
reads like the trusted ones scores above one that reads like what the rest of
the corpus holds.  Scores are means per n-gram, drawn towards zero for short
texts, and a document passes if its score reaches the model's threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrostream.llm import words as W

BUCKET_BITS = 16
#: So many n-grams of ratio zero are added to every document.
PRIOR_NGRAMS = 50
#: Labelled documents used at most: half fit the target, half set the threshold.
LABELLED_DOCUMENTS = 50_000
#: Losing a good document costs as much as keeping so many bad ones.
LOSS_WEIGHT = 10

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NEWLINE = np.arange(256) == 10

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class RatioModel:
    """Log ratio per n-gram bucket, and the least score of a good document."""

    ratios: np.ndarray
    threshold: float


def _scanned(column: pa.Array):
    """(bytes, offsets, words, word hashes) of each piece of the column."""
    for row, data, offsets in W.pieces(column):
        words = W.find_words(data, offsets)
        hasher = W.SpanHasher(data)
        yield row, data, offsets, words, hasher


def _ngrams(words: W.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and document of every word and every pair of neighbouring words."""
    documents = words.documents
    together = documents[1:] == documents[:-1]
    pairs = W.shingle_hashes(hashes, 2)[together]
    buckets = np.concatenate([hashes, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([documents, documents[1:][together]])


def _repeats(keys: np.ndarray, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs again, and occurred before, in its document."""
    keys = W.mix(keys ^ W.mix(documents.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[:-1][same]] = True
    before[order[1:][same]] = True
    return again, before


def _statistics(data, offsets, words: W.Words, hashes, hasher) -> np.ndarray:
    n = len(offsets) - 1
    inside = ~W.SPACES[data]
    lines = W.find_words(data, offsets, NEWLINE)
    filled = np.zeros(len(data) + 1, np.int64)
    np.cumsum(inside, out=filled[1:])
    has_word = filled[lines.ends] > filled[lines.starts]
    owners = lines.documents[has_word]
    _, before = _repeats(hasher(lines.starts[has_word], lines.ends[has_word]), owners)

    documents = words.documents
    windows = np.flatnonzero(documents[2:] == documents[:-2])
    again, seen = _repeats(W.shingle_hashes(hashes, 3)[windows], documents[windows])
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[windows[again | seen] + k] = True
    return np.stack([
        words.counts, W.per_document(inside & ((data & 0xC0) != 0x80), offsets),
        W.per_document(SYMBOLS[data], offsets), np.bincount(owners[before], minlength=n),
        W.per_document(repeated, words.bounds)])


def _scores(words: W.Words, hashes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    buckets, documents = _ngrams(words, hashes)
    n = len(words.bounds) - 1
    return np.bincount(documents, ratios[buckets], n) / (
        np.bincount(documents, minlength=n) + PRIOR_NGRAMS)


def score_texts(column: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """Mean log ratio of each text; 0 for one without words."""
    found = [_scores(words, hasher(words.starts, words.ends), ratios)
             for _, _, _, words, hasher in _scanned(column)]
    return np.concatenate([*found, np.empty(0)])


def judge_texts(column: pa.Array, model: RatioModel | None) -> dict[str, np.ndarray]:
    """Statistics, score and verdict of each text."""
    counts, scores = [np.empty((len(STATISTICS), 0), np.int64)], [np.empty(0)]
    for _, data, offsets, words, hasher in _scanned(column):
        hashes = hasher(words.starts, words.ends)
        counts.append(_statistics(data, offsets, words, hashes, hasher))
        scores.append(_scores(words, hashes, model.ratios) if model else np.zeros(len(offsets) - 1))
    found = dict(zip(STATISTICS, np.concatenate(counts, axis=1)))
    found["score"] = np.concatenate(scores)
    found["base_failed"] = (found["n_words"] < 50) | (
        100 * found["n_repeat_words"] > 50 * found["n_words"])
    found["kept"] = ~found["base_failed"] & (
        found["score"] >= (model.threshold if model else 0))
    return found


def _threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """The middle of the gap at which lost good and kept bad documents cost least."""
    scores = np.unique(np.concatenate([good, bad]))
    edges = np.concatenate([[scores[0] - 1], scores, [scores[-1] + 1]])
    middles = (edges[1:] + edges[:-1]) / 2
    lost = np.searchsorted(np.sort(good), middles)
    kept = len(bad) - np.searchsorted(np.sort(bad), middles)
    return float(middles[np.argmin(LOSS_WEIGHT * lost + kept)])


def fit_ratio_model(documents: DataFrame, labels: DataFrame) -> RatioModel | None:
    """Fit the target on labelled good documents, the rest on every document.

    ``labels`` has doc_id and quality (1 good, 0 bad).  A sample of them,
    bounded by LABELLED_DOCUMENTS and chosen by a hash of doc_id, is brought
    to the driver; n-grams are counted over all documents, into 2**16
    buckets.  Without good labels there is no model (None).
    """
    sample = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        LABELLED_DOCUMENTS).toPandas()
    good = sample["quality"].to_numpy() == 1
    ids = sample["doc_id"].to_numpy(np.int64)
    if not good.any():
        return None
    fitting = np.arange(len(ids)) % 2 == 0
    if not good[fitting].any():
        fitting[:] = True
    targets = ids[fitting & good]
    size = 1 << BUCKET_BITS

    def count(batches):
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            trusted = np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), targets)
            for row, _, offsets, words, hasher in _scanned(batch["text"]):
                buckets, owners = _ngrams(words, hasher(words.starts, words.ends))
                counts[0] += np.bincount(buckets, minlength=size)
                counts[1] += np.bincount(buckets[trusted[row + owners]], minlength=size)
        found = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(found), pa.array(counts[0, found]), pa.array(counts[1, found])],
            ["bucket", "corpus", "target"])

    texts = documents.select("doc_id", "text")
    counted = texts.mapInArrow(count, "bucket long, corpus long, target long").groupBy("bucket").agg(
        F.sum("corpus").alias("corpus"), F.sum("target").alias("target")).toPandas()
    corpus, target = np.ones(size), np.ones(size)
    corpus[counted["bucket"]] += counted["corpus"]
    target[counted["bucket"]] += counted["target"]
    ratios = np.log(target / target.sum()) - np.log(corpus / corpus.sum())

    order = np.argsort(ids)
    ids, good, checking = ids[order], good[order], ~fitting[order] | fitting.all()

    def score(batches):
        for batch in batches:
            batch = batch.filter(pa.array(np.isin(
                batch["doc_id"].to_numpy(zero_copy_only=False), ids[checking])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(score_texts(batch["text"], ratios))], ["doc_id", "score"])

    scored = texts.where("doc_id is not null").mapInArrow(
        score, "doc_id long, score double").toPandas()
    if not len(scored):
        return None
    is_good = good[np.searchsorted(ids, scored["doc_id"].to_numpy(np.int64))]
    scores = scored["score"].to_numpy()
    return RatioModel(ratios.astype(np.float64), _threshold(scores[is_good], scores[~is_good]))


def quality_report(documents: DataFrame, model: RatioModel | None) -> DataFrame:
    """doc_id, the counts, score, base_failed and kept of every document.

    Words are runs of anything but ASCII white space; a null text has none.
    A document fails the base rules with fewer than 50 words, or if more than
    half of them lie in three-word windows found twice or more in its text.
    Other columns are ignored, repeated rows are judged alike, and without a
    model only the base rules decide.
    """
    def judge(batches):
        for batch in batches:
            found = judge_texts(batch["text"], model)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, found.values())], ["doc_id", *found])

    counts = ", ".join(f"{name} long" for name in STATISTICS)
    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id long, {counts}, score double, base_failed boolean, kept boolean")


def good_documents(documents: DataFrame, model: RatioModel | None) -> DataFrame:
    """The rows, with all their columns, that ``quality_report`` would keep."""
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(judge_texts(batch["text"], model)["kept"]))

    return documents.mapInArrow(keep, documents.schema)
