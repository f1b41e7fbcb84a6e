"""Operators made of built-in expressions, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from helpers import words_of
from pyspark.sql import functions as F

from starforge.llm import license_scan, personal_data, quality_rules

FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Made-up addresses and numbers.
PERSONAL = [
    "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 x 256.1.1.1 0001.2.3.4", "x@y@z.w. é😀 me@x.yy 4539578763621486",
    "+1 (678) 555-5272 4040549990366437", "4539 5787-6362 1486 4539578763621486", "", None, "1" * 20_000,
    "a" * 20_000 + "@x.y", "+1+1234567890 +12345678901", "12 34 4539578763621486", " 😀 +49 170 1234567",
]


def measured(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(docs):
    extra = docs.sparkSession.createDataFrame([(1, "a|b #\n\nc d\nc d\n x\u000b"), (2, "a b c d e f g h i " * 2)], "doc_id long, text string")
    rows = quality_rules.measure(docs.select("doc_id", "text").unionByName(extra)).collect()
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.text)


def test_quality_verdicts(spark):
    prose = "the house of the man is in a town and it is for the people that go to the sea of it , "
    rows = [(i, f"{prose}{i} {prose[::-1]}" + " ".join(f"word{i}{k}" for k in range(60)), "en") for i in range(40)]
    rows += [(100, " ".join(f"##{k}$$%%" for k in range(90)), "en"), (101, None, "en"), (102, "too short", None),
             (103, "again and again " * 50, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(quality_rules.measure(docs)).collect()}
    assert all(kept[i] for i in range(40))
    assert not any(kept[i] for i in (100, 101, 102, 103))


def test_word_lists_are_rejected(spark):
    """Long texts without common words are compared, short ones of few such words are not rejected by chance."""
    rng = random.Random(1)
    own = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in "nrst"]

    def prose(n: int) -> str:
        return " ".join(rng.choice(quality_rules.COMMON_WORDS["en"]) if rng.random() < 0.25 else rng.choice(own) for _ in range(n))

    rows = [(i, prose(rng.choice([25, 60, 400])), "en") for i in range(100)]
    rows += [(100 + n, " ".join(rng.choice(own) for _ in range(n)), "en") for n in (71, 200, 900)]
    rows += [(2000, " ".join(rng.choice(own) for _ in range(200)), "a language without references")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.kept for r in quality_rules.judge(quality_rules.measure(docs)).collect()}
    assert sum(found[i] for i in range(100)) >= 98
    assert not any(found[100 + n] for n in (71, 200, 900))
    assert found[2000]


def test_quality_of_nothing(no_docs):
    assert quality_rules.judge(quality_rules.measure(no_docs)).count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def personal(text: str) -> str:
    found = []
    for rank, (kind, pattern) in enumerate(FORMS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {"email": lambda: True, "ip": lambda m=m: max(map(int, m.group().split("."))) <= 255,
                    "card": lambda d=digits: 14 <= len(d) <= 19 and luhn(d), "phone": lambda d=digits: 10 <= len(d) <= 15}
            if good[kind]():
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(x for _, _, x in sorted(found))


def test_forms_of_personal_data(spark, docs):
    rows = spark.createDataFrame(enumerate(PERSONAL), "doc_id long, text string").unionByName(docs.select("doc_id", "text"))
    listed = personal_data.listed(F.col("form_spans"))
    for r in personal_data.add_personal_spans(rows).select("text", listed.alias("found")).collect():
        assert r.found == personal(r.text or "")


def test_contexts_discover_identifiers(spark):
    # Made-up contacts: known addresses and unknown handles stand after the same words.
    rows = [(i, f"text {i} please write to user{i}@mail.example today") for i in range(30)]
    rows += [(100, "others please write to agent-007-x today"), (101, "there are 123456 stones"), (102, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.add_personal_spans(docs).withColumn(
        "masked", personal_data.masked(F.col("text"), F.col("personal_spans"))).collect()}
    assert found[100].masked == "others please write to <ID> today"
    assert found[3].masked == "text 3 please write to <EMAIL> today"
    assert found[101].masked == "there are 123456 stones"
    assert found[102].masked is None


def test_labels_and_doubtful_contexts(spark):
    # Made-up contacts: after "account:" nearly all are known, whatever word stands before; after "see item" a third.
    rows = [(i, f"text before{i} account: user{i}@mail.example today") for i in range(30)]
    rows += [(100, "other words account: agent-007-x today")]
    rows += [(200 + i, f"see item user{i}@shop.example") for i in range(10)]
    rows += [(300 + i, f"see item part-{i}00 now") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.masked for r in personal_data.add_personal_spans(docs).select(
        "doc_id", personal_data.masked(F.col("text"), F.col("personal_spans")).alias("masked")).collect()}
    assert found[100] == "other words account: <ID> today"
    assert all(found[300 + i] == f"see item part-{i}00 now" for i in range(20))


@pytest.fixture(scope="module")
def notices(spark):
    rows = ["Under the MIT License. x under-the mit  LICENSE", "CC BY-NC 4.0 cc by nc cc by nc", "mIt under the mİt license",
            "", None, "Licensed under the GNU General Public License, version 3. é", "license", "no notice here",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this thing"]
    return spark.createDataFrame(enumerate(rows), "doc_id long, text string")


def test_license_phrases(notices):
    for r in license_scan.scan_licenses(notices).collect():
        words = words_of(r.text)
        found = [(i, label) for phrase, label in license_scan.PHRASES.items()
                 for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == (min(places, default=None), max(places, default=None))
        assert r.base_labels == sorted({label for _, label in found})


def test_license_notices(notices):
    labels = {r.doc_id: r.labels for r in license_scan.scan_licenses(notices).collect()}
    assert labels == {0: ["mit"], 1: ["cc-by-nc"], 2: [], 3: [], 4: [], 5: ["gpl-3"], 6: [], 7: [], 8: ["mit"]}


def test_common_notices_and_several_in_one_file(spark):
    header = """This is free software: you can redistribute it under the terms of the GNU General Public License as published
    by the Free Software Foundation, either version 3 of the License, or any later version."""
    both = "mozilla mit gnu " + " and ".join(n for _, n, _ in license_scan.TEMPLATES)
    texts = [header if i % 3 == 0 else "the license of the software is unknown" for i in range(30)] + [both]
    found = license_scan.scan_licenses(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    labels = {r.doc_id: r.labels for r in found.collect()}
    assert [labels[i] for i in range(30)] == [["gpl-3"] if i % 3 == 0 else [] for i in range(30)]
    assert labels[30] == sorted({label for label, _, _ in license_scan.TEMPLATES})


def test_licenses_of_nothing(no_docs):
    assert license_scan.scan_licenses(no_docs).count() == 0
