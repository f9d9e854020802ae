"""Scoring texts with a word model that backs off from pairs to single words.

The probability of a word after another one is its discounted share of what
followed there in the training texts.  What the discounts set free goes to words
not seen there, in proportion to their own probability, by a backoff weight
for each preceding word that makes everything sum to one exactly (Katz).
Single words are discounted alike, and what that sets free is the probability
of all unknown words together.  Discounts follow Good and Turing: how many
pairs were seen once, twice and so on tells what a count is worth.

Counts live in tables cut into buckets of bounded size by hash.  Texts are
gathered in chunks; a chunk sends each bucket the words or word pairs it holds,
with how often it saw them in training texts, and gets back their counts over
the whole corpus.  So a pair costs one shuffle, however often a chunk repeats
it, and no task or machine ever holds the vocabulary.  A word that more pairs
follow than a bucket should hold is spread over several buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrostream.llm import words as W
from hydrostream.llm.storage import saved

CHUNK_TOKENS = 1 << 20
BUCKET_KEYS = 1 << 21
#: Counts up to this one have a discount of their own.
OWN_DISCOUNTS = 5

#: Stands for the end of a text, and as word id for nothing or the start of one.
END, NOTHING = np.uint64(0), 0

_CODEC = pa.Codec("zstd", compression_level=1)


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, the like bytes of all its values together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    head = f"{values.dtype.str}{len(values)} ".encode()
    return head + _CODEC.compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    head, data = data.split(b" ", 1)
    kind, count = np.dtype(head[:3].decode()), int(head[3:])
    planes = _CODEC.decompress(data, count * kind.itemsize, asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(kind.itemsize, count).T.copy().view(kind).ravel()


def discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off a count of 1, 2, ... and, last, the mean of these off all larger ones.

    ``seen[r - 1]`` is how many words or pairs were counted r times.  Where so
    few were counted that the estimate lies outside a count, it loses a half.
    """
    counts = np.arange(1, len(seen))
    worth = (counts + 1) * seen[1:] / np.maximum(seen[:-1], 1)
    taken = np.where((worth > 0) & (worth < counts), counts - worth, 0.5)
    return np.append(taken, taken.mean())


@dataclass
class WordModel:
    """Probabilities of single words by their count in the training texts."""

    tokens: int
    distinct: int
    taken: np.ndarray
    unknown: float

    @classmethod
    def of(cls, totals: np.ndarray) -> WordModel:
        """From the number of tokens and distinct words, then words by count 1, 2, ..."""
        taken = discounts(totals[2:])
        seen = np.append(totals[2:-1], totals[1] - totals[2:-1].sum())
        return cls(int(totals[0]), int(totals[1]), taken,
                   float(taken @ seen) / totals[0] if totals[0] else 1.0)

    def probability(self, counts: np.ndarray) -> np.ndarray:
        known = (counts - self.taken[np.minimum(counts, len(self.taken)) - 1]) / max(self.tokens, 1)
        return np.where(counts > 0, known, self.unknown)


def _totals(counts: np.ndarray) -> np.ndarray:
    """Sum and number of positive counts, then how many are 1, 2, ..."""
    counts = counts[counts > 0]
    by_count = np.bincount(np.minimum(counts, OWN_DISCOUNTS + 2), minlength=OWN_DISCOUNTS + 3)
    return np.concatenate([[counts.sum(), len(counts)], by_count[1:OWN_DISCOUNTS + 2]]).astype(np.int64)


def _find_chunks(batches):
    """Texts of about CHUNK_TOKENS tokens: distinct words, and the tokens as places among them."""
    held, number = [], 0

    def chunk():
        ids, held_out, counts, tokens = map(list, zip(*held))
        vocabulary, codes = np.unique(np.concatenate(tokens), return_inverse=True)
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([len(codes)]),
            pa.array([sum(ids, [])], pa.list_(pa.int64())), pa.array([pack(np.concatenate(held_out))]),
            pa.array([pack(np.concatenate(counts))]), pa.array([pack(vocabulary)]),
            pa.array([pack(codes.astype(np.int32))])],
            ["chunk", "n_tokens", "doc_ids", "held_out", "counts", "vocabulary", "codes"])

    for batch in batches:
        ids = batch["doc_id"].to_pylist()
        held_out = batch["held_out"].to_numpy(zero_copy_only=False).astype(np.uint8)
        for row, data, offsets in W.pieces(batch["text"]):
            data = W.LOWER[data]
            words = W.find_words(data, offsets)
            n = len(words.counts)
            tokens = np.full(len(words.starts) + n, END)
            tokens[np.arange(len(words.starts)) + words.documents] = W.SpanHasher(data)(words.starts, words.ends)
            held.append((ids[row:row + n], held_out[row:row + n], words.counts + 1, tokens))
            if sum(len(h[3]) for h in held) >= CHUNK_TOKENS:
                yield chunk()
                held, number = [], number + 1
    if held:
        yield chunk()


class _Chunk:
    """The tokens of a chunk, and the word pairs in them once its words are known."""

    def __init__(self, row: dict):
        self.vocabulary, self.codes = unpack(row["vocabulary"]), unpack(row["codes"])
        self.lengths = unpack(row["counts"])
        self.held_out = np.repeat(unpack(row["held_out"]).astype(bool), self.lengths)
        if "words" in row:
            self.ids, self.counts = (np.concatenate([unpack(part[c]) for part in row["words"]])
                                     for c in ("ids", "counts"))

    def find_pairs(self, buckets: int) -> None:
        """Distinct pairs of neighbours, and the buckets that count them.

        ``places`` has each token's pair.  After the pairs, preceding words of
        held-out tokens are asked for once in each of their buckets, for
        their backoff weights.
        """
        size = len(self.vocabulary)
        before = np.empty_like(self.codes)
        before[1:] = self.codes[:-1]
        before[np.cumsum(self.lengths) - self.lengths] = size
        # The start of a text precedes something as often as texts end.
        ids, counts = np.append(self.ids, NOTHING), np.append(self.counts, self.counts[0])
        pairs, self.places = np.unique(before.astype(np.int64) * size + self.codes, return_inverse=True)
        self.pair_counts = np.bincount(self.places[~self.held_out], minlength=len(pairs))
        self.before, self.after = np.divmod(pairs, size)
        parts = 1 + counts // BUCKET_KEYS
        asked = np.unique(before[self.held_out])
        self.asked = np.repeat(asked, parts[asked])
        part = np.arange(len(self.asked)) - np.repeat(np.cumsum(parts[asked]) - parts[asked], parts[asked])
        self.contexts = ids[np.append(self.before, self.asked)]
        self.words = np.append(self.ids[self.after], np.full(len(part), NOTHING))
        part = np.append(W.mix(self.words[:len(pairs)].astype(np.uint64)) % parts[self.before].astype(np.uint64),
                         part.astype(np.uint64))
        bucket = W.mix(W.mix(self.contexts.astype(np.uint64)) + part) % np.uint64(buckets)
        self.order = np.argsort(bucket, kind="stable")
        self.edges = np.searchsorted(bucket[self.order], np.arange(buckets + 1))
        self.context_counts = counts


def _rows(batches):
    for batch in batches:
        yield from batch.to_pylist()


def _ask_words(buckets: int):
    """Each chunk's words, with their number in its training texts, for every bucket."""
    def ask(batches):
        for row in _rows(batches):
            chunk = _Chunk(row)
            counts = np.bincount(chunk.codes[~chunk.held_out], minlength=len(chunk.vocabulary))
            # Buckets are ranges of hashes, so a sorted vocabulary stays in order.
            edges = np.searchsorted(chunk.vocabulary >> np.uint64(32), np.arange(buckets + 1) * (1 << 32) // buckets)
            rows = [(k, row["chunk"], pack(chunk.vocabulary[a:b]), pack(counts[a:b]))
                    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*rows)], ["bucket", "chunk", "words", "counts"])

    return ask


def _count_words(buckets: int):
    """Ids and corpus counts of a bucket's words for every chunk that asked, and totals."""
    def count(table: pa.Table) -> pa.Table:
        bucket, asked = table["bucket"][0].as_py(), [unpack(w) for w in table["words"].to_pylist()]
        words, places = np.unique(np.concatenate(asked), return_inverse=True)
        counts = np.bincount(places, np.concatenate([unpack(c) for c in table["counts"].to_pylist()]),
                             len(words)).astype(np.int64)
        ids = np.empty(len(words), np.int64)  # frequent words get small ids, which pack well
        ids[np.lexsort((words, -counts))] = 1 + bucket + buckets * np.arange(len(words))
        edges = np.cumsum([len(a) for a in asked])[:-1]
        return pa.table({
            "bucket": pa.array([bucket] * (len(asked) + 1), pa.int64()),
            "chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
            "ids": pa.array([*map(pack, np.split(ids[places], edges)), None], pa.binary()),
            "counts": pa.array([*map(pack, np.split(counts[places], edges)), None], pa.binary()),
            "totals": pa.array([None] * len(asked) + [_totals(counts).tolist()], pa.list_(pa.int64()))})

    return count


def _ask_pairs(buckets: int):
    """Each chunk's word pairs, with their number in its training texts, for every bucket."""
    def ask(batches):
        for row in _rows(batches):
            chunk = _Chunk(row)
            chunk.find_pairs(buckets)
            none = np.zeros(len(chunk.asked), np.int64)
            columns = [values[chunk.order] for values in (
                chunk.contexts, chunk.words, np.append(chunk.counts[chunk.after], none),
                np.append(chunk.pair_counts, none))]
            rows = [(k, row["chunk"], *(pack(c[a:b]) for c in columns))
                    for k, (a, b) in enumerate(zip(chunk.edges[:-1], chunk.edges[1:])) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)],
                                             ["bucket", "chunk", "contexts", "words", "word_counts", "counts"])

    return ask


def _count_pairs(model: WordModel):
    """Corpus counts of a bucket's pairs for every chunk that asked, and totals.

    For a preceding word asked for by itself, ``followers`` has how many
    words followed it once, twice and so on, and ``lower`` their probability
    as single words.
    """
    def count(table: pa.Table) -> pa.Table:
        asked = [unpack(c) for c in table["contexts"].to_pylist()]
        contexts = np.concatenate(asked)
        words, word_counts, counts = (np.concatenate([unpack(x) for x in table[c].to_pylist()])
                                      for c in ("words", "word_counts", "counts"))
        _, first, places = np.unique(W.mix(contexts.astype(np.uint64)) + words.astype(np.uint64) * W.BASE,
                                     return_index=True, return_inverse=True)
        counts = np.bincount(places, counts, len(first)).astype(np.int64)
        seen = first[counts > 0]
        known, owners = np.unique(contexts[seen], return_inverse=True)
        kinds = np.minimum(counts[counts > 0], OWN_DISCOUNTS + 1) - 1
        followers = np.bincount(owners * (OWN_DISCOUNTS + 1) + kinds, minlength=len(known) * (OWN_DISCOUNTS + 1))
        followers = np.append(followers.reshape(-1, OWN_DISCOUNTS + 1), np.zeros((1, OWN_DISCOUNTS + 1), np.int64), 0)
        lower = np.append(np.bincount(owners, model.probability(word_counts[seen]), len(known)), 0.0)
        out, at = [], 0
        for name, part in zip(table["chunk"].to_pylist(), asked):
            own = slice(at, at + len(part))
            at += len(part)
            alone = part[words[own] == NOTHING]
            where = np.searchsorted(known, alone)
            where[np.append(known, -1)[where] != alone] = len(known)
            out.append((name, pack(counts[places[own]]), pack(followers[where].ravel()), pack(lower[where]), None))
        out.append((None, None, None, None, _totals(counts).tolist()))
        columns = zip(*out)
        kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        return pa.table([pa.array([table["bucket"][0].as_py()] * len(out), pa.int64()),
                         *map(pa.array, columns, kinds)],
                        ["bucket", "chunk", "counts", "followers", "lower", "totals"])

    return count


def _score(buckets: int, model: WordModel, taken: np.ndarray):
    """Scores of each chunk's documents from the counts it was sent."""
    def score(batches):
        for row in _rows(batches):
            chunk = _Chunk(row)
            chunk.find_pairs(buckets)
            ordered = np.concatenate([unpack(part["counts"]) for part in row["pairs"]])
            counts = np.empty_like(ordered)
            counts[chunk.order] = ordered
            counts = counts[:len(chunk.before)]
            asked = chunk.asked[chunk.order[chunk.order >= len(counts)] - len(counts)]
            followers = np.concatenate([unpack(part["followers"]) for part in row["pairs"]])
            lower = np.concatenate([unpack(part["lower"]) for part in row["pairs"]])
            size = len(chunk.context_counts)
            free = np.bincount(asked, followers.reshape(-1, len(taken)) @ taken, size)
            total = chunk.context_counts[chunk.before]
            single = model.probability(chunk.counts)
            backoff = np.ones(size)
            followed = chunk.context_counts > 0
            backoff[followed] = (free / np.maximum(chunk.context_counts, 1) / (
                1 - np.bincount(asked, lower, size)))[followed]
            seen = counts > 0
            pairs = backoff[chunk.before] * single[chunk.after]
            pairs[seen] = (counts - taken[np.minimum(counts, len(taken)) - 1])[seen] / total[seen]
            owners = np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
            base = np.log10((chunk.counts + 1) / (model.tokens + model.distinct + 1))
            sums = [np.bincount(owners, values, len(chunk.lengths)) for values in (
                (chunk.counts > 0)[chunk.codes], base[chunk.codes], np.log10(pairs)[chunk.places])]
            n = len(chunk.lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(unpack(row["held_out"]).astype(bool)),
                 pa.array(chunk.lengths), pa.array(sums[0].astype(np.int64)), pa.array([model.tokens] * n),
                 pa.array(sums[1]), pa.array(sums[2])],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def _sum_totals(answers: DataFrame) -> np.ndarray:
    """Totals of all buckets; only these few numbers reach the driver."""
    found = answers.where("totals is not null").select(F.posexplode("totals")).groupBy("pos").agg(
        F.sum("col").alias("total")).toPandas()
    totals = np.zeros(OWN_DISCOUNTS + 3, np.int64)
    totals[found["pos"]] = found["total"]
    return totals


def _by_chunk(answers: DataFrame, name: str, *columns: str) -> DataFrame:
    return answers.where("chunk is not null").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("bucket", *columns))).alias(name))


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probabilities of all texts under a model of those not held out.

    Gives doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    Tokens are words, runs of anything but ASCII white space with A-Z in lower
    case, and one end for each text; a null text has only its end.  n_known
    counts tokens that occur in the training texts, which have train_tokens in
    all.  base_score is the text's log10 probability by single words with one
    added to every count, score that by the backoff model.  Without training
    texts every token is unknown and certain.  Rows whose ``held_out`` is null
    are trained on; repeated rows count each time; other columns are ignored.
    """
    chunks = saved(documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")).mapInArrow(
        _find_chunks, "chunk long, n_tokens long, doc_ids array<long>, held_out binary, counts binary, "
                      "vocabulary binary, codes binary"), "token-chunks")
    tokens = chunks.agg(F.sum("n_tokens")).first()[0] or 0
    buckets = tokens // BUCKET_KEYS + 1

    words = saved(chunks.mapInArrow(
        _ask_words(buckets), "bucket long, chunk long, words binary, counts binary").groupBy("bucket").applyInArrow(
        _count_words(buckets), "bucket long, chunk long, ids binary, counts binary, totals array<long>"), "word-counts")
    model = WordModel.of(_sum_totals(words))
    chunks = chunks.join(_by_chunk(words, "words", "ids", "counts"), "chunk")

    pairs = saved(chunks.mapInArrow(
        _ask_pairs(buckets), "bucket long, chunk long, contexts binary, words binary, word_counts binary, "
                             "counts binary").groupBy("bucket").applyInArrow(
        _count_pairs(model), "bucket long, chunk long, counts binary, followers binary, lower binary, "
                             "totals array<long>"), "pair-counts")
    taken = discounts(_sum_totals(pairs)[2:])
    return chunks.join(_by_chunk(pairs, "pairs", "counts", "followers", "lower"), "chunk").mapInArrow(
        _score(buckets, model, taken), "doc_id long, held_out boolean, n_tokens long, n_known long, "
                                       "train_tokens long, base_score double, score double")
