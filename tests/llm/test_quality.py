import random
import re

from starlens.llm.quality import STOP_WORDS, drop_low_quality, measure_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        sum(w in STOP_WORDS for w in words),
    )


def measured(docs):
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed n_stop_words"
    return [(r.doc_id, tuple(r[n] for n in names.split()), r.kept) for r in
            measure_quality(docs).collect()]


def test_measures_equal_a_plain_count(make_docs):
    pick = random.Random(3)
    gaps = [" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x0c", "\n\n", " "]
    texts = [None, "", " ", "\n \n", "one", "a b c", "a b c a b c", "x x x x x x", "é|ü <b>\n" * 40]
    texts += ["the cat | sat\n" * 30, "word " * 20_000]
    for _ in range(40):
        words = pick.choices("the of ab é # *x* größe end. \U0001f600".split(), k=pick.randint(1, 120))
        texts.append("".join(w + pick.choice(gaps) for w in words))
    found = {i: m for i, m, _ in measured(make_docs(list(enumerate(texts))))}
    for i, text in enumerate(texts):
        if len(text or "") < 50_000:
            assert found[i] == by_hand(text), repr(text)
    assert found[10] == (20_000, 80_000, 0, 0, 20_000, True, 0)


def test_prose_is_kept_and_junk_is_not(make_docs):
    pick = random.Random(5)
    nouns = "river garden letter window market winter teacher bridge corner music".split()
    prose = " ".join(
        f"{pick.choice(['The', 'of', 'a', 'to'])} {pick.choice(nouns)}{i}" for i in range(100)
    )
    rows = [
        (1, prose),
        (2, prose.upper()),
        (3, " | ".join(prose.split())),
        (4, "Buy now. " * 100),
        (5, None),
        (None, prose),
        (1, prose),
    ]
    kept = sorted(((i, k) for i, _, k in measured(make_docs(rows))), key=str)
    assert kept == sorted(
        [(1, True), (1, True), (2, False), (3, False), (4, False), (5, False), (None, True)], key=str
    )


def test_empty_table_and_extra_columns(make_docs):
    assert measured(make_docs([])) == []
    docs = make_docs([(1, "a b")]).selectExpr("*", "1 as words", "2 as runs", "'x' as kept")
    assert len(measured(docs)) == 1


def test_languages_without_stop_words_are_kept(spark):
    """Invented Polish prose; words are numbered so that none repeat."""
    polish = " ".join(f"{w}{i}" for i in range(20) for w in "rzeka ogród okno zima most".split())
    rows = [(1, polish, "pl"), (2, polish, None), (3, polish, "en"), (4, polish, "EN-gb"), (5, polish, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {i: k for i, _, k in measured(docs)} == {1: True, 2: True, 3: False, 4: False, 5: True}
    assert sorted(r.doc_id for r in drop_low_quality(docs).collect()) == [1, 2, 5]
    assert drop_low_quality(docs.drop("lang")).count() == 5
    assert drop_low_quality(docs.limit(0)).collect() == []
