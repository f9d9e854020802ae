"""Corpus operators against brute force, exact round trips and held-out labels."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from hydrostream.llm import (chunks, licenses, mixing, near_duplicates, neighbours, packing, quality,
                             quotations, repeated_text, suffix_array, token_files, tokens)
from texts import prose

SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, key int"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from (doc_id, text) or (doc_id, text, source); two columns have clashing names."""
    def make(rows):
        return spark.createDataFrame(
            [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None, "large", 1) for r in rows], COLUMNS)
    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, repeated, non-ASCII and very long texts."""
    passage = prose(7, 90)
    return [None, "", " \n\t ", "one", "two words", prose(1, 120), prose(1, 120), prose(2, 80) + " " + passage,
            passage + "\n" + prose(3, 100), "é  ü　  漢字  x", "aaaa" * 300, prose(4, 9000),
            prose(5, 3000).replace(" ", "\n", 40), "All rights reserved. CC BY, cc-by"]


@pytest.fixture(scope="module")
def documents(make_documents, odd_texts):
    return make_documents([(k, t, None if k % 3 == 0 else f"s{k % 3}") for k, t in enumerate(odd_texts)])


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_suffix_array_equals_sorting():
    pick = np.random.default_rng(0)
    for _ in range(300):
        symbols = pick.integers(0, pick.integers(1, 5), pick.integers(0, 30)).tolist()
        assert suffix_array.suffix_array(np.array(symbols, int)).tolist() == sorted(
            range(len(symbols)), key=lambda k: symbols[k:])


def assert_repeats_are_cut(make_documents, texts, length):
    documents, texts = make_documents(list(enumerate(texts))), [(t or "").encode() for t in texts]
    starts = Counter(t[k:k + length] for t in texts for k in range(len(t) - length + 1))
    found = by_id(repeated_text.removal_report(documents, length))
    cut = by_id(repeated_text.without_repeats(documents, length))
    for k, text in enumerate(texts):
        gone = set()
        for at in range(len(text) - length + 1):
            if starts[text[at:at + length]] > 1:
                gone.update(range(at, at + length))
        kept = bytes(b for at, b in enumerate(text) if at not in gone)
        assert (found[k].n_bytes, found[k].n_removed) == (len(text), len(gone))
        assert found[k].n_spans == sum(at - 1 not in gone for at in gone)
        assert found[k].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert (cut[k].text or "").encode() == kept and cut[k].size == "large"


@pytest.mark.parametrize("length", [400, 100])
def test_repeated_passages_equal_brute_force(make_documents, odd_texts, length):
    assert_repeats_are_cut(make_documents, odd_texts, length)


def test_passages_around_a_frequent_phrase_equal_brute_force(make_documents):
    phrase, passages = prose(8, 12), [prose(k, 30) for k in range(40)]
    texts = [f"{passages[k % 40] if k % 3 else prose(1000 + k, 30)} {phrase} {passages[k % 37]}" for k in range(900)]
    assert_repeats_are_cut(make_documents, texts, 150)


def test_parts_of_equal_windows_have_equal_keys():
    shared = prose(1, 60)
    keys = []
    for k in (2, 3):
        text = np.frombuffer(f"{prose(k, 20)} {shared} {prose(k + 9, 5)}".encode(), np.uint8)
        first, last, place, key = repeated_text.split_snippet(text, 2, 100)
        assert first[0] == 0 and last[-1] == len(text) - 100 and (first[1:] == last[:-1] + 1).all()
        assert ((place >= last) & (place <= first + 100 - repeated_text.GRAM)).all()
        keys.append({text[w:w + 100].tobytes(): part for a, b, part in zip(first, last, key) for w in range(a, b + 1)})
    both = keys[0].keys() & keys[1].keys()
    assert len(both) > 200 and all(keys[0][w] == keys[1][w] for w in both)


def test_near_duplicates_equal_brute_force(make_documents, odd_texts):
    base = prose(20, 300).split()
    edited = [" ".join(base[:k * 9] + [f"edit{k}"] + base[k * 9 + 1:]) for k in range(1, 30)]
    texts = odd_texts + [" ".join(base), *edited, " ".join(base[:200])]
    sets = []
    for t in texts:
        w = SPACE_WORD.findall((t or "").lower())
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = min(group[a], group[b])
    found = by_id(near_duplicates.near_duplicates(
        make_documents(list(enumerate(texts))), shingle_words=3, percent=85))
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]


def test_long_signatures_of_short_texts_stay_within_the_radius():
    pick = np.random.default_rng(11)
    for size in (5, 10, 20):
        for _ in range(200):
            values = pick.integers(0, 1 << 63, size).astype(np.uint64)
            a, b = (near_duplicates.long_signature(v) for v in (values, values[size // 5:]))
            assert sum(int(x).bit_count() for x in (a ^ b).view(np.uint64)) <= near_duplicates.long_radius(80)


def test_short_texts_cut_at_many_lengths_are_one_group(make_documents):
    words = prose(60, 120).split()
    found = near_duplicates.near_duplicates(make_documents(
        [(k, " ".join(words[:k])) for k in range(12, 120)]), shingle_words=3, percent=85).collect()
    assert {r.component_id for r in found} == {12}


def test_token_files_hold_every_id(spark, documents, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    path = tokens.default_tokenizer()
    plain = Tokenizer.from_file(path)
    token_files.write_token_files(documents, str(tmp_path / "ids"), path)
    found, start = by_id(token_files.read_token_files(spark, str(tmp_path / "ids"))), 0
    for k, text in enumerate(odd_texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[k].start, found[k].ids) == (start, ids)
        start += len(ids)


def test_ids_of_every_width_are_decoded():
    ids = np.random.default_rng(3).integers(0, 200_000, 70_001).astype(np.uint32)
    assert (token_files.decode_ids(*token_files.encode_ids(ids), len(ids)) == ids).all()


def test_sequences_hold_every_piece_once(documents):
    pieces = packing.token_pieces(documents, tokens.default_tokenizer(), 256)
    rows = packing.packed(pieces, 256).collect()
    assert len(rows) == pieces.count()
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert by_sequence.get(r.sequence_id, 0) == r.offset
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 256
    assert all(r.length == 256 for r in rows if r.piece)


def test_every_capacity_holds():
    lengths = np.random.default_rng(1).integers(1, 100, 400)
    bins, _ = packing.best_fit(lengths, np.array([100, 3, 5000.0]))
    for b in set(bins.tolist()):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and ((own ** 2).sum() <= 5000 or len(own) == 1)


def test_mix_reaches_its_targets(make_documents):
    texts = [(k, prose(k, 20 + k % 30), f"s{k % 4}" if k % 4 else None) for k in range(400)]
    rows = mixing.mixing_report(make_documents(texts), mixing.falling_and_rising).collect()
    taken, target = Counter(), {}
    for r in rows:
        source = texts[r.doc_id][2]
        taken[source] += r.taken
        target[source] = r.target
        assert r.size == len(texts[r.doc_id][1].split()) and r.taken <= 3 * r.size
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))
    assert all(abs(taken[s] - target[s]) <= 100 for s in target)
    firsts = [r.positions[0] for r in rows if r.positions]
    assert firsts == sorted(firsts)
    mixed = mixing.mixed_documents(make_documents(texts), mixing.falling_and_rising)
    assert mixed.count() == sum(len(r.positions) for r in rows) and "key" in mixed.columns


def test_small_sources_stop_at_the_nearest_document(make_documents):
    rows = mixing.mixing_report(make_documents([(k, prose(k, 50 + 10 * k), f"s{k // 3}") for k in range(24)]),
                                mixing.falling_and_rising).collect()
    for source in range(8):
        own = [r for r in rows if r.doc_id // 3 == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2


def test_mix_keeps_columns_named_like_its_own(make_documents):
    names = ("target", "source_size", "positions", "position", "document", "segment")
    documents = make_documents([(k, prose(k, 30), f"s{k % 3}") for k in range(30)])
    named = documents.selectExpr("*", *(f"doc_id as {name}" for name in names))
    mixed = mixing.mixed_documents(named, mixing.falling_and_rising)
    assert mixed.columns == named.columns
    assert all(r[name] == r.doc_id for r in mixed.collect() for name in names)


def test_shares_stop_at_their_limits():
    assert mixing.share_out(10, {"a": 5, "b": 2, "c": 1}, {"a": 3, "b": 100, "c": 100}) == {
        "a": 3, "b": pytest.approx(14 / 3), "c": pytest.approx(7 / 3)}


def test_quality_counts_and_held_out_verdicts(spark, make_documents, odd_texts):
    texts = odd_texts + [prose(k, 150) for k in range(100, 200)] + [
        " ".join(w + "###" for w in prose(k, 150).split()) for k in range(200, 260)]
    documents = make_documents(list(enumerate(texts)))
    n = len(odd_texts)
    labels = spark.createDataFrame([(k, int(k < n + 100)) for k in range(n, len(texts), 2)], "doc_id long, quality int")
    model = quality.fit_ratio_model(documents, labels)
    found = by_id(quality.quality_report(documents, model))
    for k, text in enumerate(texts):
        words = SPACE_WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {at + d for at, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if SPACE_WORD.search(x)]
        assert tuple(found[k][c] for c in quality.STATISTICS) == (
            len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))
    assert all(found[k].kept == (k < n + 100) for k in range(n + 1, len(texts), 2))
    assert quality.good_documents(documents, model).count() == sum(r.kept for r in found.values())
    assert quality.fit_ratio_model(documents, labels.limit(0)) is None


def test_licences(make_documents):
    notice = dict(licenses.NOTICES)["mpl"]
    found = by_id(licenses.license_report(make_documents([
        (1, "All rights reserved.\nX. All RIGHTS, reserved"), (2, prose(1, 50) + " " + notice.replace("terms", "new terms")),
        (3, None), (4, "rights reserved all")])))
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].labels) == (2, 0, 4, "reserved")
    assert (found[2].labels, found[2].base_labels, found[2].n_base) == ("mpl", "", 0)
    assert (found[3].n_words, found[3].score, found[3].first_word) == (0, 0.0, None)
    assert found[4].n_base == 0


def test_half_a_notice_twice_is_not_the_whole(make_documents):
    found = by_id(licenses.license_report(make_documents([
        (1, "the MIT license, the MIT license"), (2, "Released under the MIT license")])))
    assert (found[1].labels, found[1].score) == ("", 0.5)
    assert (found[2].labels, found[2].score) == ("mit", 1.0)


def test_chunks_find_a_passage_after_an_insertion(make_documents):
    passage = prose(50, 60)
    rows = chunks.repeated_spans(make_documents([
        (1, prose(51, 70) + " " + passage), (2, "x" + passage + " " + prose(52, 40)), (3, prose(53, 200)), (4, None)])).collect()
    assert {(r.doc_id, r.first_doc_id) for r in rows} == {(2, 1)}


def test_chunks_find_copies_of_short_texts(make_documents):
    short, other = prose(54, 3), prose(55, 12)
    rows = chunks.repeated_spans(make_documents([
        (1, short), (2, other), (3, short), (4, other), (5, prose(56, 5))])).collect()
    assert {tuple(r) for r in rows} == {(3, 0, len(short), 1), (4, 0, len(other), 2)}


def test_neighbours_reach_the_exact_ones(spark):
    vectors = np.random.default_rng(5).normal(size=(1500, 16)).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [
        (9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(df, df.vec_id % 20 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    assert sorted(found) == list(range(0, 1500, 20))
    hits = [len({v for v, _ in found[q].values()} & set(np.argsort(-exact[q])[:20].tolist())) for q in found]
    assert all(len(r) == 20 for r in found.values()) and np.mean(hits) >= 18


def test_quotations_rebuild_conversations(spark):
    """The messages are made up for the test."""
    rows = [(1, "Shall we meet?\nTuesday is free."), (2, "Yes.\n> Shall we meet?\n> Tuesday is free."),
            (3, "At ten?\n> Yes.\n>> Shall we meet?\n>> Tuesday is free."), (4, "Other matter"), (5, None),
            (6, "Not me.\n> tuesday  is free.")]
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.text) for r in quotations.linked_messages(
        spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, 0, None, rows[0][1]), 2: (1, 1, 1, "Yes."), 3: (1, 2, 2, "At ten?"),
                     4: (4, 0, None, "Other matter"), 5: (5, 0, None, ""), 6: (1, 1, 1, "Not me.")}


def test_copied_conversations_stay_apart(spark):
    """The messages are made up for the test: 300 conversations with the same words."""
    rows = []
    for k in range(0, 900, 3):
        rows += [(k, "Any news?"), (k + 1, "None yet.\n> Any news?"), (k + 2, "Pity.\n> None yet.\n>> Any news?")]
    messages = spark.createDataFrame(rows, "message_id long, text string").repartition(4)
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id) for r in quotations.linked_messages(
        messages).collect()}
    assert found == {k: (k - k % 3, k % 3, k - 1 if k % 3 else None) for k in range(900)}


def test_last_writers_are_carried_between_ranges(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    pick = np.random.default_rng(8)
    events = [(int(h), k, bool(w)) for k in range(3000) for h, w in [(pick.choice([1, 1, 1, 2, 3]), pick.random() < .01)]]
    df = spark.createDataFrame(events, "hash long, message_id long, writes boolean")
    found = {r.message_id: r.parent_id for r in quotations.latest_writers(
        df.where("not writes").selectExpr("hash", "message_id", "2 as kind"), df.where("writes")).collect()}
    spark.conf.set(coalesce, before)
    last, expected = {}, {}
    for h, k, writes in events:
        if writes:
            last[h] = k
        elif h in last:
            expected[k] = last[h]
    assert found == expected


def test_empty_tables(spark, make_documents, tmp_path):
    empty = make_documents([(1, "x")]).limit(0)
    path = tokens.default_tokenizer()
    token_files.write_token_files(empty, str(tmp_path / "ids"), path)
    for result in (near_duplicates.near_duplicates(empty), repeated_text.removal_report(empty),
                   repeated_text.without_repeats(empty), quality.quality_report(empty, None),
                   mixing.mixing_report(empty, mixing.falling_and_rising), licenses.license_report(empty),
                   mixing.mixed_documents(empty, mixing.falling_and_rising), chunks.repeated_spans(empty),
                   packing.packed(packing.token_pieces(empty, path, 64), 64),
                   token_files.read_token_files(spark, str(tmp_path / "ids")),
                   quotations.linked_messages(spark.createDataFrame([], "message_id long, text string"))):
        assert result.count() == 0
