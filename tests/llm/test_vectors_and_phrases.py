"""Near fingerprints, collocations and whitening, against plain Python and numpy."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from starforge.llm import collocations, simhash, whitening


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes: list[int], differences: int) -> dict[int, int]:
    group = {c: c for c in codes}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if (a ^ b).bit_count() <= differences and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_groups_of_near_fingerprints(docs):
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    groups, lowest = plain_groups([f for _, f in rows], 4), {}
    for i, f in rows:
        if i is not None:
            lowest[groups[f]] = min(i, lowest.get(groups[f], i))
    for block in (50_000, 5):
        found = simhash.add_near_groups(simhash.add_fingerprints(docs), block=block)
        assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id, r.lang) for r in found.collect()), key=str) == sorted(
            ((r.doc_id, f, lowest[groups[f]], r.lang) for r, (_, f) in zip(docs.collect(), rows, strict=True)), key=str)


def test_search_finds_all_near_codes():
    rng = random.Random(8)
    for spread in (3, 8, 20):
        centres = [rng.getrandbits(64) for _ in range(6)]
        codes = sorted({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(spread), rng.randrange(4))) for _ in range(300)})
        found = np.array(codes, np.uint64)
        found = found[np.argsort(simhash.gray_rank(found))]
        roots = simhash.near_groups(found, np.zeros(len(found), np.int64), 2)
        expected = plain_groups(codes, 2)
        pairs = {(expected[int(c)], int(found[r])) for c, r in zip(found, roots, strict=True)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_a_fingerprint_is_the_hash_of_a_single_run(spark):
    text = "One two  é"
    assert simhash.fingerprint(text) == plain_fingerprint(text) == xxhash.xxh64_intdigest("one two é".encode(), 42)
    assert spark.sql("SELECT xxhash64('one two é') AS h").first().h % 2**64 == simhash.fingerprint(text)


def test_nothing_has_no_near_fingerprints(no_docs):
    assert simhash.add_near_groups(simhash.add_fingerprints(no_docs)).count() == 0


# ---------------------------------------------------------------- collocations


def plain_collocations(rows: list[tuple], support: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        scored = []
        for p, a in candidates.items():
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if not any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                       for q, b in candidates.items()):
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def test_collocations(spark):
    rng = random.Random(4)
    words = ["new", "York", "the", "city", "of", "é", "日本", "x", "a-b"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", " ", ". ", ",", "\n"]) for _ in range(rng.choice([0, 1, 4, 60])))
        rows.append((text + "New York city hall" * (i % 3), rng.choice(["en", "en", "fr", None])))
    rows += [(None, "en"), ("", None), (" .. ", "fr"), ("x " * 300, "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "text string, lang string, phrase string")
    for support, top in ((5, 2000), (30, 7)):
        found = collocations.leading_collocations(docs, support=support, top=top)
        fields = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        assert sorted(tuple(r[c] for c in fields) for r in found.collect()) == plain_collocations(rows, support, top)
    assert collocations.leading_collocations(docs.limit(0)).count() == 0


# ---------------------------------------------------------------- whitening


def test_leading_components():
    rng = np.random.default_rng(2)
    for size, values in ((6, [9, 4, 4, 1, 0, 0]), (40, np.geomspace(1e6, 1e-6, 40)), (1, [3]), (5, [1] * 5), (4, [0] * 4),
                         (30, [5, 5 - 1e-9, 5 - 2e-9, *[1] * 27]), (3, [7, 0, 0])):
        axes = np.linalg.qr(rng.standard_normal((size, size)))[0]
        matrix = (axes * np.array(values, float)) @ axes.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.leading_components(matrix, min(4, size))
        assert np.allclose(found, sorted(values, reverse=True)[:4], atol=1e-12 * max(values) + 1e-300)
        assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-13)
        assert np.allclose(vectors @ matrix, found[:, None] * vectors, atol=1e-12 * max(values) + 1e-300)


def test_whitening(spark):
    rng = np.random.default_rng(6)
    vectors = [[float(np.float32(c)) for c in v] for v in rng.standard_normal((200, 6)) * [3, 2, 1.5, 1, .5, .2]]
    vectors += [vectors[0]] * 50 + [vectors[1]]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "kept") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<float>, deviation string")
    model = whitening.fit_whitening(rows)
    whole = np.floor(np.array(vectors) * 256)
    distinct = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert model.n == len(distinct) and model.identity_error < 1e-10
    found = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert sorted(found) == list(range(len(vectors)))
    expected = (whole - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([found[i].whitened for i in range(len(vectors))])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    sums = [int(s) for s in distinct.sum(axis=0)]
    for i, v in enumerate(whole.astype(int).tolist()):
        assert found[i].deviation == sum((model.n * x - s) ** 2 for x, s in zip(v, sums, strict=True))


def test_whitening_without_variance_or_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0]), (3, None)], "vec_id long, embedding array<float>")
    found = whitening.whiten(rows, whitening.fit_whitening(rows)).collect()
    assert [(r.vec_id, r.whitened, r.deviation) for r in found] == [(1, [None, None], 0), (2, [None, None], 0)]
    for none in (rows.limit(0), rows.filter("vec_id = 3")):
        assert whitening.fit_whitening(none) is None
        assert whitening.whiten(none, None).columns == ["vec_id", "whitened", "deviation"]


@pytest.mark.parametrize("x", [5, 2**40])
def test_deviations_are_exact_or_null(x):
    sums = (3, 7)
    exact = int(sum(Fraction(10 * x - s) ** 2 for s in sums))
    assert whitening.deviations(np.array([[x, x]]), 10, sums).to_pylist() == [exact if exact < 2**63 else None]
