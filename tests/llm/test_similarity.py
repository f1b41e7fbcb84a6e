"""Similar texts, shared passages and benchmark text, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
from helpers import words_of

from starforge.llm import decontamination, ngram_join, passages


def shingles(text: str | None) -> set:
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows: list[tuple]) -> dict:
    """text: (lowest id of its class, number of links)."""
    ids = defaultdict(list)
    for i, text in rows:
        ids[text or ""].append(i)
    sets, links, group = {t: shingles(t) for t in ids}, Counter(), {t: {t} for t in ids}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                group[a] |= group[b]
                for t in group[a]:
                    group[t] = group[a]
    return {t: (min((i for x in group[t] for i in ids[x] if i is not None), default=None), links[t]) for t in ids}


def test_classes_of_similar_texts(docs):
    expected = classes([(r.doc_id, r.text) for r in docs.collect()])
    for block in (1000, 3):
        found = ngram_join.add_similar_classes(docs, block=block)
        assert found.count() == docs.count()
        assert all((r.class_id, r.n_links) == expected[r.text or ""] for r in found.collect())


def test_one_text_of_each_class_stays(docs):
    docs = docs.filter("doc_id IS NULL OR text IS NULL OR text != 'another text of the same id'")
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns
    expected = classes([(r.doc_id, r.text) for r in docs.collect()])
    found = Counter(expected[r.text or ""][0] for r in kept.collect())
    assert set(found) == {c for c, _ in expected.values()} and max(found.values()) == 1


def test_nothing_is_similar_to_nothing(no_docs):
    assert ngram_join.add_similar_classes(no_docs).count() == 0
    assert passages.shared_passages(no_docs).count() == 0


def test_compact_windows():
    rng = np.random.default_rng(1)
    for _ in range(50):
        before = np.concatenate([[0], np.cumsum(rng.integers(0, 40, 4))])
        hashes = rng.permutation(np.arange(1, before[-1] + 1)).astype(np.uint64)
        expected = set()
        for a, b in zip(before[:-1].tolist(), before[1:].tolist(), strict=True):
            for c in range(a, b):
                first = max([i + 1 for i in range(a, c) if hashes[i] < hashes[c]], default=a)
                last = min([i - 1 for i in range(c + 1, b) if hashes[i] < hashes[c]], default=b - 1)
                if last - first >= 4:
                    expected.add((first, c, last))
        found = passages.compact_windows(hashes, before, 5)
        assert set(zip(*[x.tolist() for x in found], strict=True)) == expected


def test_documents_with_shared_passages(docs):
    holders = defaultdict(set)
    rows = [r for r in docs.collect() if r.doc_id is not None and r.doc_id not in (1, 7)]
    for r in rows:
        words = words_of(r.text)
        for i in range(len(words) - 49):
            holders[tuple(words[i:i + 50])].add(r.doc_id)
    found = passages.shared_passages(docs).collect()
    assert {i for ids in holders.values() if len(ids) > 1 for i in ids} <= {r.doc_id for r in found}
    by_id = {r.doc_id: words_of(r.text) for r in rows}
    for r in found:
        if r.doc_id in by_id and r.other_id in by_id:
            other, part = Counter(by_id[r.other_id]), Counter(by_id[r.doc_id][r.start_word:r.end_word])
            assert r.end_word - r.start_word >= 50
            assert sum((part & other).values()) >= 0.8 * sum(part.values())


def test_passages_with_a_word_more_less_or_changed(spark):
    rng, rows = random.Random(8), []
    word = lambda: f"w{rng.randrange(10**6)}"
    for i in range(300):
        passage = [word() for _ in range(56)]
        other, middle = passage.copy(), rng.randrange(20, 36)
        other[middle:middle + (i % 3 > 0)] = [word()] if i % 3 < 2 else []
        rows += [(2 * i + k, " ".join([word() for _ in range(40)] + p + [word() for _ in range(40)]))
                 for k, p in enumerate((passage, other))]
    found = {r.doc_id: r.other_id for r in passages.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == i ^ 1 for i in found)
    for change in range(3):
        assert sum(2 * i in found for i in range(change, 300, 3)) >= 90


def test_passages_of_which_many_other_texts_hold_a_part(spark):
    rng, rows, pairs = random.Random(9), [], []
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    for i in range(60):
        passage = words(50)
        for held in [50, 50] + [45] * (2, 60)[i % 2]:
            rows.append((len(rows), " ".join(words(20) + passage[:held] + words(20))))
        pairs.append(len(rows) - 2 - (2, 60)[i % 2])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (500, 25):
        found = {(r.doc_id, r.start_word, r.end_word, r.other_id) for r in passages.shared_passages(docs, block=block).collect()}
        assert all(any(d == a and o == b and s <= 20 and e >= 70 for d, s, e, o in found)
                   for p in pairs for a, b in ((p, p + 1), (p + 1, p)))


def leaks(text: str | None, items: list[tuple]) -> tuple:
    words, hits, found = words_of(text), set(), set()
    for item, passage in items:
        wanted = words_of(passage)
        size = min(10, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hits.update(range(i, i + size))
                found.add(item)
    return len(words), sorted(hits), sorted(x for x in found if x is not None)


def test_benchmark_text(spark):
    rng = random.Random(3)
    some = "a b c the of é x1".split()
    texts = [" ".join(rng.choices(some, k=rng.choice([0, 1, 5, 30, 200]))) for _ in range(80)] + [None, "", "...", "Only"]
    items = [(str(i), " ".join(rng.choices(some, k=rng.choice([0, 1, 3, 10, 12])))) for i in range(20)]
    items += [("20", None), ("21", "only"), ("22", texts[3]), (None, "x1 x1 é"), ("21", "only")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_chars in (50_000_000, 200):
        for r in decontamination.find_benchmark_text(docs, benchmark, block_chars=block_chars).collect():
            assert (r.n_words, r.hits, r["items"]) == leaks(texts[r.doc_id], items)
    assert decontamination.find_benchmark_text(docs, benchmark.limit(0)).filter("size(hits) > 0").count() == 0
    assert decontamination.find_benchmark_text(docs.limit(0), benchmark).count() == 0
