"""The backoff model, periodic runs and hard negatives against brute force."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydrostream.llm import hard_negatives, language_model, periodic_runs
from texts import prose

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "one", "ONE one One", "é  ü　  漢字  x", "a " * 2000, prose(1, 5000),
             *(prose(k, 40 + k) for k in range(30)), prose(3, 43)]


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts beside columns named like those the operators make."""
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(ODD_TEXTS)],
                                 "doc_id long, text string, words string, bucket int")


def backoff_scores(texts, held_out):
    """Plain Katz scores of tokenized texts, and what the probabilities after each word sum to."""
    single, pairs, before = Counter(), Counter(), Counter()
    for text, out in zip(texts, held_out):
        if not out:
            single.update(text)
            pairs.update(zip([None, *text], text))
            before.update([None, *text[:-1]])

    def taken(counts):
        return language_model.discounts(np.array([sum(c == r for c in counts.values()) for r in range(1, 7)]))

    by_word, by_pair, total = taken(single), taken(pairs), sum(single.values())
    unknown = sum(by_word[min(c, 6) - 1] for c in single.values()) / total
    followers = defaultdict(list)
    for (v, w), c in pairs.items():
        followers[v].append((w, c))

    def alone(w):
        return (single[w] - by_word[min(single[w], 6) - 1]) / total if single[w] else unknown

    backoff = {v: sum(by_pair[min(c, 6) - 1] for _, c in seen) / before[v] / (1 - sum(alone(w) for w, _ in seen))
               for v, seen in followers.items()}

    def after(v, w):
        c = pairs[v, w]
        return (c - by_pair[min(c, 6) - 1]) / before[v] if c else backoff.get(v, 1.0) * alone(w)

    sums = [sum(after(v, w) for w in [*single, "never seen"]) for v in [*list(followers)[:20], "never seen"]]
    return [(len(t), sum(w in single for w in t), total,
             sum(math.log10((single[w] + 1) / (total + len(single) + 1)) for w in t),
             sum(math.log10(after(v, w)) for v, w in zip([None, *t], t))) for t in texts], sums


def test_backoff_model_equals_brute_force(documents):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    texts = [[*SPACE_WORD.findall((t or "").translate(lower)), " end"] for t in ODD_TEXTS]
    held_out = [k % 4 == 1 for k in range(len(texts))]
    expected, sums = backoff_scores(texts, held_out)
    assert sums == pytest.approx([1.0] * len(sums))
    rows = language_model.score_documents(documents.repartition(3), F.col("doc_id") % 4 == 1).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.held_out == held_out[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[r.doc_id][:3]
        assert (r.base_score, r.score) == pytest.approx(expected[r.doc_id][3:])


def test_backoff_beats_single_words_on_held_out_texts(spark):
    pick, follows = random.Random(5), {}
    for k in range(200):
        follows[f"w{k}"] = [f"w{pick.randrange(200)}" for _ in range(4)]
    texts = []
    for k in range(300):
        text = ["w0"]
        while len(text) < 60:
            text.append(pick.choice(follows[text[-1]]))
        texts.append((k, " ".join(text)))
    rows = language_model.score_documents(
        spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 5 == 0).where("held_out").collect()
    assert sum(r.score for r in rows) > 0.5 * sum(r.base_score for r in rows)


def test_backoff_without_training_texts(documents):
    rows = language_model.score_documents(documents, F.lit(True)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.score == r.base_score == r.n_known == 0 for r in rows)


def test_packed_arrays_come_back():
    for values in (np.arange(0), np.array([1, -2, 1 << 60]), np.array([1.5, -0.0]), np.array([7], np.uint64),
                   np.array([True, False]), np.arange(300, dtype=np.int32)):
        back = language_model.unpack(language_model.pack(values))
        assert back.dtype == values.dtype and back.tolist() == values.tolist()


def all_runs(symbols, least_words, copies):
    """Every run by comparing the text with itself at each distance."""
    found, n = {}, len(symbols)
    for period in range(1, n // copies + 1):
        at = 0
        while at + period < n:
            end = at
            while end + period < n and symbols[end] == symbols[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(least_words, copies * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted(((a, length, p) for (a, length), p in found.items()), key=lambda r: (r[0], r[2]))


def with_repeats(pick, words):
    for _ in range(pick.randint(0, 3)):
        if words:
            a = pick.randrange(len(words))
            period, end = pick.randint(1, (len(words) - a) // 2 + 1), pick.randint(a, len(words))
            words[a:end] = [words[a + k % period] for k in range(end - a)]
    return words


def test_runs_equal_brute_force():
    pick = random.Random(1)
    for _ in range(600):
        words = with_repeats(pick, [pick.randint(1, pick.choice([1, 2, 30])) for _ in range(pick.randint(0, 160))])
        symbols = periodic_runs.W.mix(np.array(words, np.uint64))
        for least, copies in ((24, 3), (9, 3), (3, 3), (24, 5)):
            found = periodic_runs.find_runs(symbols, least, copies)
            assert [tuple(r) for r in found.tolist()] == all_runs(words, least, copies)


def test_run_report_and_collapsed_texts(spark):
    pick = random.Random(2)
    texts = ODD_TEXTS[:7] + [" \n".join(with_repeats(pick, prose(k, pick.randint(20, 300)).split())) for k in range(60)]
    documents = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, start int")
    report = {r.doc_id: r for r in periodic_runs.run_report(documents).collect()}
    collapsed = {r.doc_id: r.collapsed for r in periodic_runs.collapse_runs(documents).collect()}
    for k, text in enumerate(texts):
        words = SPACE_WORD.findall(text or "")
        runs = all_runs(words, 24, 3)
        gone = {i for a, length, p in runs for i in range(a + p, a + length)}
        assert collapsed[k] == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
        lines = "".join(f"{a},{length},{p}\n" for a, length, p in runs)
        assert tuple(report[k]) == (
            k, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(collapsed[k].encode()).hexdigest())


def test_hard_negatives_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    vectors = [(k, int(pick.integers(4)), pick.integers(-9, 10, 3).tolist()) for k in range(400)]
    vectors += [(400 + k, k % 2, [5, 5, 5]) for k in range(60)]  # many ties
    odd = [(500, None, [1, 1, 1]), (501, 1, None), (502, 1, [1, None, 1]), (503, 9, [4, 4, 4]), (504, 1, [])]
    table = spark.createDataFrame([(*v, 1) for v in vectors + odd],
                                  "vec_id long, label int, embedding array<long>, anchor_id int")
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 9 == 8)
    expected = []
    rows = vectors + [odd[3]]
    for anchor, label, vector in rows:
        if anchor % 9 == 8:
            ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
            for s, positive, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
                expected += [(anchor, positive, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(fits)]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_best_rows_break_ties_by_id():
    scores, ids = np.array([3, 5, 5, 5, 1] * 9), np.arange(45)[::-1]
    expected = sorted(range(45), key=lambda k: (-scores[k], ids[k]))
    for count in (1, 5, 30, 60):
        assert hard_negatives._best(scores, ids, count).tolist() == expected[:count]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert language_model.score_documents(empty, F.lit(False)).count() == 0
    assert periodic_runs.run_report(empty).count() == 0
