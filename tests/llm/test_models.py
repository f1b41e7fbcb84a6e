"""Language identification, perplexity, token files and packing."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starforge.llm import language_id, packing, perplexity, token_files


@pytest.fixture(scope="module")
def languages(spark):
    """Made-up languages that differ in their syllables."""
    rng, rows = random.Random(2), []
    for i in range(200):
        lang, parts = rng.choice([("aa", ["ba", "lo", "mi"]), ("bb", ["tz", "ek", "ür"])])
        rows.append((i, " ".join("".join(rng.choices(parts, k=3)) for _ in range(30)), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_languages(languages):
    model = language_id.train_language_model(languages.filter("doc_id < 100"))
    found = language_id.predict_language(languages.filter("doc_id >= 100"), model)
    assert found.filter("lang = lang_pred AND score > 0.9 AND score <= 1").count() == 100


def test_texts_without_language(languages, docs, no_docs):
    model = language_id.train_language_model(languages)
    odd = docs.sparkSession.createDataFrame([(1, None), (2, ""), (3, "12 -"), (4, "b")], "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in language_id.predict_language(odd, model).collect()}
    assert found[1] == found[2] == found[3] == ("und", False)
    assert found[4][1]
    assert language_id.predict_language(docs, model).count() == docs.count()
    untrained = language_id.train_language_model(no_docs)
    assert language_id.predict_language(odd, untrained).filter("lang_pred = 'und'").count() == 4


def test_chances_add_up(languages):
    """After any known context, the chances of all characters sum to 1."""
    counts = perplexity.ngram_counts(languages, "text")
    context = counts.orderBy(F.desc("n")).first()["code"] >> perplexity.BITS << perplexity.BITS
    wanted = languages.sparkSession.range(context, context + (1 << perplexity.BITS)).toDF("code")
    assert perplexity.ngram_chances(counts, wanted).agg(F.sum("chance")).first()[0] == pytest.approx(1, abs=1e-6)


def test_shards_give_the_same_perplexity(languages):
    counts = perplexity.ngram_counts(languages, "text")
    chances = perplexity.ngram_chances(counts, counts)
    one, many = ({r.doc_id: r.perplexity for r in perplexity.score_perplexity(languages, chances, "text", n).collect()}
                 for n in (10**6, 20))
    assert one == pytest.approx(many)


def test_texts_by_id_in_shards(languages):
    ids = languages.filter("doc_id % 3 = 0").select(F.col("doc_id").alias("id"))
    for shard_rows in (1_000, 10):
        found = perplexity.texts_of(languages, ids, "doc_id", "text", shard_rows)
        assert sorted(r.doc_id for r in found.collect()) == list(range(0, 200, 3))


def test_long_texts_with_few_words_of_abuse(languages, spark):
    rng, texts = random.Random(6), {r.doc_id: r.text for r in languages.collect()}
    # "grawlix" stands for an insult; the texts are made up.
    rude = {i: texts[i].replace(" ", " grawlix ", 1) for i in range(0, 200, 4)}
    rows = [(i, rude.get(i, t), "aa" if "ba" in t else "bb") for i, t in texts.items()]
    every = spark.createDataFrame(rng.sample(rows, len(rows)), languages.schema)
    seen = every.filter("doc_id < 120")
    found = {r.doc_id: r for r in perplexity.classify_quality(
        every, seen.filter("doc_id % 4 > 0"), seen.filter("doc_id % 4 = 0")).collect()}
    assert not any(found[i].kept for i in rude)
    assert not any(found[i].n_telltale for i in texts if i not in rude)


def test_telltale_ngrams_need_several_different_texts(spark):
    rows = [(t,) for t in ["same made-up text"] * 30 + ["rude one", "rude two", "rude 3", None, ""]]
    bad = spark.createDataFrame(rows, "text string")
    counts = perplexity.ngram_counts(spark.createDataFrame([("a good text",)], "text string"), "text")
    found = perplexity.telltale_ngrams(bad, counts, 1000, "text", min_texts=3)
    codes = perplexity.ngram_codes(pa.array(["rude "]))[0].tolist()
    assert sorted(r.code for r in found.collect()) == sorted(codes)


def test_noise_is_not_kept(languages, docs, no_docs):
    rng = random.Random(4)
    noise = [(1000 + i, "".join(rng.choices("#$%&xyz()0123", k=200)), "aa") for i in range(20)] + [(2000, None, "aa")]
    every = languages.unionByName(docs.sparkSession.createDataFrame(noise, languages.schema))
    found = perplexity.classify_quality(every, languages.filter("doc_id < 150")).collect()
    assert sum(r.kept for r in found if r.doc_id < 200) >= 190
    assert not any(r.kept for r in found if r.doc_id >= 1000)
    assert perplexity.classify_quality(docs, no_docs).filter("kept").count() == 0
    assert perplexity.classify_quality(no_docs, docs).count() == 0


@pytest.mark.parametrize("top", [1, 2, 40, 5_000, 50_257, 2**33, 2**63])
def test_packed_ids_come_back(top):
    rng = random.Random(top)
    for n in (0, 1, 5, 255, 257, 3_000):
        ids = np.array([rng.randrange(top) if rng.random() < 0.9 else rng.randrange(3) for _ in range(n)], np.uint64)
        words, blocks, escapes = token_files.pack(ids)
        assert (token_files.unpack(words, escapes) == ids).all()
        for i, first in enumerate(blocks.tolist()):
            assert (token_files.unpack(words[first:], escapes) == ids[i * token_files.BLOCK:]).all()


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    odd = ["a  b", " x", "x ", "a\n b", "a \nb", "   ", "a   b", "I'm we'll 12 3", "a\tb c", "é 😀 x", "a  b"]
    rows = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(500 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    token_files.write_tokens(rows, str(tmp_path / "ids"), definition)
    found = token_files.read_tokens(spark, str(tmp_path / "ids")).orderBy("start").collect()
    tokenizer, texts = Tokenizer.from_str(definition), defaultdict(list)
    for r in rows.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        texts[r.doc_id].append((len(ids), zlib.crc32(ids.tobytes())))
    assert len(found) == rows.count()
    start = 0
    for r in found:
        assert r.start == start
        texts[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        start += r.n_tokens
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)


def test_words_go_to_the_tokenizer_together():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = token_files.Encoder(f.read())
    tokenizer, given = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    texts = [" ".join(f"word{i * j}, 'll{i}é" for j in range(1, 100)) for i in range(50)]
    ids, lengths = encoder(pa.array(texts), 0)
    assert ids.tolist() == [i for t in texts for i in [*tokenizer.encode(t, add_special_tokens=False).ids, 0]]
    assert len(lengths) == 50 and len(given) < 100


def test_packing(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([0, 5, 40, 90, 130, 250]), rng.choice(["a", "a", "b", None]), rng.randrange(40), "x") for i in range(500)]
    rows += [(900, None, "a", None, "x"), (901, 300, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, n long, source string, cluster long, place string")
    found = packing.pack_documents(docs, "n", "source", "cluster", capacity=100, chunk_rows=64).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        if r.sequence_id is not None:
            sequences[r.sequence_id].append(r)
    for doc_id, n, *_ in rows:
        parts = sorted((r.piece_start, r.piece_length) for r in pieces[doc_id] if r.sequence_id is not None)
        assert sum(size for _, size in parts) == (n or 0)
        assert [a for a, _ in parts] == [sum(size for _, size in parts[:i]) for i in range(len(parts))]
        assert pieces[doc_id]
    for held in sequences.values():
        held.sort(key=lambda r: r.place)
        assert [r.place for r in held] == [sum(x.piece_length for x in held[:i]) for i in range(len(held))]
        assert sum(r.piece_length for r in held) <= 100
        clusters = [r.cluster for r in held if r.cluster is not None]
        assert len(clusters) == len(set(clusters))
    assert packing.pack_documents(docs.limit(0), "n", "source", "cluster").count() == 0
