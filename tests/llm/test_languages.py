"""Code lengths equal a plain reading of the method, and held-out texts get their language."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from compare import data_dir
from starlens.llm.languages import byte_statistics, document_languages, learn_languages, predict_languages

TEXTS = [
    ("aa", "the cat and the hat, THE end"),
    ("aa", "then the other cat"),
    ("bb", "le chat et le chapeau été"),
    ("bb", "les autres chats"),
    ("bb", ""),
    (None, "der Hut"),
    ("cc", None),
]


def padded(text):
    return b"\n\n\n" + bytes(c + 32 if 65 <= c <= 90 else c for c in text.encode())


def plain_bits(text, contexts):
    """Codes byte after byte with dictionaries of what followed each context."""
    data, bits = padded(text), 0.0
    for i in range(3, len(data)):
        excluded, chance = set(), 1.0
        for k in (3, 2, 1, 0):
            seen = {s: n for s, n in contexts[data[i - k : i]].items() if s not in excluded}
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                chance *= seen[data[i]] / total
                break
            chance *= len(seen) / total
            excluded |= set(seen)
        else:
            chance /= 256 - len(excluded)
        bits -= math.log2(chance)
    return bits


def plain_contexts(stream):
    contexts = defaultdict(Counter)
    for i in range(3, len(stream)):
        for k in range(4):
            contexts[stream[i - k : i]][stream[i]] += 1
    return contexts


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(TEXTS, "lang string, text string").coalesce(1)


def test_code_lengths_equal_plain_coding(labelled):
    model = learn_languages(labelled)
    assert model.languages == ["aa", "bb"]
    texts = ["the", "", "chats été", "Ünseen ☃ bytes", "cat " * 50]
    found = model.code_lengths(pa.array(texts))
    for column, language in enumerate(model.languages):
        stream = b"".join(padded(t) for lang, t in TEXTS if lang == language)
        wanted = [plain_bits(t, plain_contexts(stream)) for t in texts]
        assert found[:, column] == pytest.approx(wanted, rel=1e-4)


def test_every_labelled_byte_is_counted(labelled):
    counts = byte_statistics(labelled).groupBy("lang").sum("n").collect()
    lengths = {lang: sum(len(padded(t)) for x, t in TEXTS if x == lang) - 3 for lang in ("aa", "bb")}
    assert dict(map(tuple, counts)) == lengths


def test_texts_without_letters_are_undetermined(spark, labelled):
    rows = [(1, None, 7), (2, "", 7), (3, "12 + 34 = ?", 7), (4, "the cat", 7), (5, "le chat " * 200_000, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, SCORE int")
    found = predict_languages(docs, learn_languages(labelled)).collect()
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "aa", "bb"]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = predict_languages(docs, learn_languages(labelled.limit(0)))
    assert {(r["lang_pred"], r["score"]) for r in nothing.collect()} == {("und", 0.0)}


def test_held_out_documents_get_their_language(spark):
    folder = str(data_dir() / "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(docs, "doc_id").where("lang IS NOT NULL")
    right, everything = found.where("lang = lang_pred").count(), found.count()
    assert everything > 200 and right >= 0.98 * everything


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_languages(spark, str(tmp_path))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"] and found.collect() == []
