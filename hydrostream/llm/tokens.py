"""Token ids of whole texts, each distinct word encoded once per worker.

A byte-level BPE tokenizer never merges across the start of a run of white
space, so a text's ids are those of its words, each taken with the white space
before it.  A corpus repeats its words far more often than it coins them:
encoding them once and looking the rest up is many times faster than encoding
every text, with the same ids.  Tokenizers of other kinds encode whole texts.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa

from hydrostream.llm import words as W

#: Words kept by an encoder; a full store is emptied, which costs time only.
KEPT_WORDS = 2_000_000
#: New words encoded as one text; longer texts take the tokenizer more time per word.
JOINED_WORDS = 256
PIECE_BYTES = 2 << 20


def default_tokenizer() -> str:
    """byte_bpe_50k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _no_wide_space(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely no white space beyond ASCII."""
    third = data[np.maximum(ends - 3, 0)]
    return (data[np.maximum(ends - 2, 0)] != 0xC2) & ((third < 0xE1) | (third > 0xE3))


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words with their leading white space begin, document starts included.

    No cut follows a character that may be white space beyond ASCII, since
    the tokenizer looks at a run of white space as a whole.
    """
    space = W.SPACES[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = space[1:] & ~space[:-1]
    places = np.flatnonzero(cut)
    cut[places] = _no_wide_space(data, places)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Encodes string columns with a tokenizer file, adding an end id to each text."""

    def __init__(self, path: str, end_id: int = 0):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        kind = json.loads(self.tokenizer.to_str())
        split = kind.get("pre_tokenizer") or {}
        self.by_word = (kind.get("normalizer") is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space")
                        and not any(t["lstrip"] or t["rstrip"] for t in kind["added_tokens"]))
        # A byte-level vocabulary has one letter per byte.
        words = self.tokenizer.get_vocab()
        self.sizes = np.ones(max(words.values()) + 1, np.int64)
        self.sizes[list(words.values())] = [len(w) for w in words]
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of the known words, and the slot that holds each one's ids.
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        # Slot 0 holds the end id.
        self.ids, self.n_ids = np.full(1 << 16, self.end_id, np.uint32), 1
        self.starts, self.n_slots = np.zeros(1 << 16, np.int64), 1
        self.starts[1] = 1

    def _encoded(self, texts: list[bytes]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in found]

    def _split(self, ids: np.ndarray, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that were encoded as one text, and how many each has.

        Every id stands for a fixed number of bytes, which tells where a
        word's ids end.
        """
        if len(words) == 1:
            return ids, np.array([len(ids)])
        reached = np.cumsum(self.sizes[ids])
        wanted = np.cumsum([len(w) for w in words])
        ends = np.searchsorted(reached, wanted)
        if ends[-1] >= len(ids) or (reached[ends] != wanted).any():
            found = self._encoded(words)
            return np.concatenate(found), np.array([len(f) for f in found])
        return ids, np.diff(ends + 1, prepend=0)

    def _learn(self, words: list[bytes], joinable: np.ndarray) -> np.ndarray:
        """Store the ids of new words; gives their slots."""
        order = np.argsort(~joinable, kind="stable")
        n = int(joinable.sum())
        groups = [[words[k] for k in order[a:min(a + JOINED_WORDS, n)]] for a in range(0, n, JOINED_WORDS)]
        groups += [[words[k]] for k in order[n:]]
        ids, counts = (np.concatenate(x) for x in zip(*map(
            self._split, self._encoded([b"".join(g) for g in groups]), groups)))
        while self.n_ids + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        while self.n_slots + len(counts) + 1 > len(self.starts):
            self.starts = np.resize(self.starts, 2 * len(self.starts))
        self.ids[self.n_ids:self.n_ids + len(ids)] = ids
        self.starts[self.n_slots + 1:self.n_slots + 1 + len(counts)] = self.n_ids + np.cumsum(counts)
        slots = np.empty(len(words), np.int64)
        slots[order] = np.arange(self.n_slots, self.n_slots + len(words))
        self.n_ids, self.n_slots = self.n_ids + len(ids), self.n_slots + len(words)
        return slots

    def encode(self, column: pa.Array):
        """(ids, bounds) of consecutive rows: row r owns ids[bounds[r]:bounds[r + 1]]."""
        for row, data, offsets in W.pieces(column, PIECE_BYTES):
            if not self.by_word:
                texts = [t or "" for t in column.slice(row, len(offsets) - 1).to_pylist()]
                found = [e.ids + [self.end_id] for e in
                         self.tokenizer.encode_batch(texts, add_special_tokens=False)]
                yield np.concatenate(found).astype(np.uint32), np.cumsum([0, *map(len, found)])
                continue
            if self.n_slots > KEPT_WORDS:
                self._forget()
            starts = _cuts(data, offsets)
            ends = np.append(starts[1:], len(data))[:len(starts)]
            keys, where, place = np.unique(
                W.SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
            places = np.searchsorted(self.keys, keys)
            new = np.ones(len(keys), bool)
            inner = places < len(self.keys)
            new[inner] = self.keys[places[inner]] != keys[inner]
            if new.any():
                raw = data.tobytes()
                first, last = starts[where[new]], ends[where[new]]
                # Words that begin with white space, and don't end with any, can stand in one text.
                joinable = W.SPACES[data[first]] & ~W.SPACES[data[last - 1]] & _no_wide_space(data, last)
                learnt = self._learn([raw[a:b] for a, b in zip(first.tolist(), last.tolist())], joinable)
                self.slots = np.insert(self.slots, places[new], learnt)
                self.keys = np.insert(self.keys, places[new], keys[new])
                places = np.searchsorted(self.keys, keys)
            slots = self.slots[places][place]
            owned = np.searchsorted(starts, offsets[1:])
            slots = np.insert(slots, owned, 0)
            lengths = self.starts[slots + 1] - self.starts[slots]
            total = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(self.starts[slots] - total[:-1], lengths) + np.arange(total[-1])]
            yield ids, np.concatenate([[0], total[owned + np.arange(1, len(owned) + 1)]])


@lru_cache(maxsize=1)
def text_encoder(path: str, end_id: int) -> TextEncoder:
    """The worker's encoder, kept with its words from one task to the next."""
    return TextEncoder(path, end_id)


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
