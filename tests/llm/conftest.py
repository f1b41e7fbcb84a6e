from __future__ import annotations

import os
import random
import sys

import pytest
from pyspark.sql import DataFrame

sys.path.insert(0, os.path.dirname(__file__))


def invented(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """Made-up text of ``n`` words."""
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="session")
def docs(spark) -> DataFrame:
    """Made-up documents: plain ones, copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    texts = [invented(rng, rng.choice([3, 30, 120, 300])) for _ in range(60)]
    for i in range(8):
        base = texts[i * 3 + 1].split()
        near = base.copy()
        near[len(near) // 2] = "changed"
        texts += [" ".join(base), " ".join(near)]
    passage = invented(rng, 70)
    texts += [f"{invented(rng, 40)} {passage} {invented(rng, 30)}" for _ in range(6)]
    texts += [None, "", " \n ", "one", "...", "é 😀 ñandú", "a b c d e " * 3000, "x" * 50_000]
    rows = [(i, t, "en" if i % 3 else "fr", f"s{i % 4}", "kept") for i, t in enumerate(texts)]
    rows += [rows[1], rows[1], (None, texts[2], None, None, None), (7, "another text of the same id", "en", None, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")


@pytest.fixture(scope="session")
def no_docs(docs) -> DataFrame:
    return docs.limit(0)
