"""Search results equal those of scoring every document, whatever the blocks."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from compare import data_dir
from starlens.llm import search
from starlens.llm.search import benchmark_sources, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, queries, top):
    held = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in held]
    documents, words = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for _, c in held for t in c)
    out = []
    for name, text in queries:
        asked, scores = Counter(terms(text)), []
        for (i, counts), n in zip(held, lengths):
            score = 0
            for term, repeats in asked.items():
                if tf := counts[term]:
                    weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[term] + 1)))
                    m = 100 - 25 + 25 * n * documents // words
                    score += repeats * weight * (10**9 * tf // (1000 * tf + 12 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(name, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return out


@pytest.mark.parametrize("entries, small", [(4_000_000, 256), (300, 1), (4_000, 4)])
def test_results_equal_plain_scoring(spark, monkeypatch, entries, small):
    """Spark searches with the usual sizes, one process with segments and blocks of any size."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Été", "x-y", "ÉTÉ", "日本"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 200])))) for i in range(800)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)]
    docs += [(2000, None), (2001, ""), (2002, " -- "), (2003, "w1 " * 30_000), (2003, "w7")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 30])))) for i in range(30)]
    queries += [(90, None), (91, ""), (92, "unheard of"), (93, docs[3][1]), (94, "W1 w1 w1 w2")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    monkeypatch.setattr(search, "QUERY_BYTES", 800)
    wanted = plain_search(docs, queries, 5)
    assert sorted(map(tuple, search_documents(frame, asked, top=5).collect())) == sorted(wanted)
    shared = in_one_process(docs, queries, entries, small, monkeypatch)
    assert shared == sorted(wanted)


def in_one_process(docs, queries, entries, small, monkeypatch):
    """The search's own steps one after the other."""
    monkeypatch.setattr(search, "SEGMENT_ENTRIES", entries)
    monkeypatch.setattr(search, "SMALL_LIST", small)
    words = search._terms(pa.array([t or "" for _, t in queries]))
    asked = [words.index[a:b].tolist() for a, b in zip(words.bounds, words.bounds[1:])]
    batch = pa.RecordBatch.from_pydict({"id": [i for i, _ in docs], "text": [t for _, t in docs]})
    index = list(search._postings(words.vocabulary, "text")(iter([batch.slice(k, 50) for k in range(0, len(docs), 50)])))
    totals = Counter()
    for counts in search._document_counts(len(words.vocabulary))(iter(index)):
        totals.update(dict(zip(*counts.to_pydict().values())))

    class Shared:
        value = search._queries([i for i, _ in queries], asked, len(words.vocabulary), totals)

    out = []
    for found in search._search(Shared, 5)(iter(index)):
        rows = zip(*(found.column(n).to_pylist() for n in ("query", "id", "score")))
        out += [(q, rank, i, s) for rank, (q, i, s) in enumerate(rows, 1)]
    return sorted(out)


def test_stored_benchmark_items(spark):
    folder = str(data_dir() / "sf0.001")
    tables = [spark.read.parquet(f"{folder}/{t}.parquet").collect() for t in ("documents", "benchmark")]
    docs, items = [(r["doc_id"], r["text"]) for r in tables[0]], [(r["item_id"], r["text"]) for r in tables[1]]
    assert sorted(map(tuple, benchmark_sources(spark, folder).collect())) == sorted(plain_search(docs, items, 20))


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, score int, id string")
    asked = spark.createDataFrame([(1, "a", 2)], "item_id long, text string, rank int")
    for d, q in ((docs.limit(0), asked), (docs, asked.limit(0))):
        assert search_documents(d, q).collect() == []
    assert [r["id"] for r in search_documents(docs, asked).collect()] == [1]
