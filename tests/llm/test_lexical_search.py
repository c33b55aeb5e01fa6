import math
import re
from collections import Counter

import pytest

from attriflow.llm import lexical_search
from attriflow.llm.lexical_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, item_id string"


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, k=10):
    counts = [(i, Counter(terms(text))) for i, text, *_ in docs if i is not None and terms(text)]
    total = sum(sum(c.values()) for _, c in counts)
    held = Counter(w for _, c in counts for w in c)
    rows = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * len(counts) // total
            weight = {w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[w] + 1))) for w in c}
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in terms(text) if w in c)
            if score > 0:
                scores.append((-score, i))
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.fixture()
def small_blocks(monkeypatch):
    monkeypatch.setattr(lexical_search, "GROUP", 3)
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", 200)


def test_ranks_like_scoring_every_document(spark, small_blocks):
    words = ["tea", "Éclair", "x1", "milk", "sugar", "leaf", "cup", "pot", "the", "of"]
    docs = [(i, " ".join(words[(i * j + j * j) % 10] for j in range(1, 3 + i % 17)), "clash") for i in range(300)]
    docs += [(300 + i, "tea of the cup", None) for i in range(40)] + [(400, None, None), (401, " .,! ", None), (402, "tea " * 5000, None)]
    items = [("a", "Tea, milk & sugar"), ("b", "the the éclair"), ("c", "nothing here"), ("d", None), ("e", ""), ("f", "x1 cup of the tea")]
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"))
    assert {tuple(row) for row in found.collect()} == expected(docs, items)


def test_many_items_are_searched_in_parts(spark, small_blocks, monkeypatch):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 10)
    docs = [(i, f"w{i % 7} w{i % 5} w{i % 3}", None) for i in range(60)]
    items = [(str(i), f"w{i % 7} w{(i + 1) % 7}") for i in range(20)]
    found = rank_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string"), k=3)
    assert {tuple(row) for row in found.collect()} == expected(docs, items, 3)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "tea", None)], DOCS), spark.createDataFrame([("a", "tea")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
