"""Corpus operators against plain counts over small texts made up for the tests."""

import base64
import collections
import json
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest
from starlens.llm import decontamination
from starlens.llm.decontamination import benchmark_matches, drop_contaminated
from starlens.llm.lines import drop_repeated_lines
from starlens.llm.repeats import remove_repeats, string_ranks
from starlens.llm.secrets import find_secrets, scan_secrets
from starlens.llm import simhash
from starlens.llm.tokens import (
    WordEncoder,
    default_tokenizer,
    length_histogram,
    limit_totals,
    read_positions,
    write_tokens,
)
from starlens.llm.urls import PAGE_RULES, filter_urls
from starlens.operators.components import connected_components
from starlens.storage import new_folder

ODD = [(1, None), (2, ""), (3, " \n "), (None, "no id"), (4, "twice"), (4, "twice"), (5, "long " * 30_000)]


def test_secrets_need_their_structure(make_docs):
    # Keys and tokens below are made up for the test.
    header = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=")
    key = b"\x30\x2e\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x70\x04\x22\x04\x20" + bytes(range(32))
    text = f"é token= abcdef {header}.payload.sign {base64.b64encode(key).decode()} AKIA{'A1' * 8}"
    found = [(text[s.start : s.end].split("=")[0][:4], s.kind) for s in find_secrets(text)]
    assert found == [("toke", "assign"), ("eyJh", "signed_token"), ("MC4C", "private_key"), ("AKIA", "access")]
    assert find_secrets(text.replace("MC4C", "MC5C").replace("eyJh", "eyKh"))[1].kind == "access"
    assert len(scan_secrets(make_docs(ODD)).collect()) == len(ODD)
    assert scan_secrets(make_docs([])).collect() == []


def test_private_keys_are_found_in_common_layouts():
    # Keys below are made up for the test: counted bytes in the nesting of real ones.
    part = lambda tag, data: bytes([tag, 0x82, *len(data).to_bytes(2)]) + data
    long = part(0x30, b"\x02\x01\x00" + part(0x02, bytes(range(256))) + part(0x02, bytes(range(201))))
    short = [b"\x30\x2e\x02\x01\x00\x30\x05\x06\x03\x2b\x65\x70\x04\x22\x04\x20" + bytes([k] * 32) for k in range(3)]
    lines = base64.encodebytes(long).decode().split()
    found = lambda text: [text[s.start : s.end] for s in find_secrets(text) if s.kind == "private_key"]
    for end in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\n\t", "\\n\\t"):
        assert found(f"-----BEGIN-----{end}{end.join(lines)}{end}-----END-----") == [end.join(lines)]
    bare = [base64.b64encode(k).decode() for k in short]
    assert found("\n".join(bare)) == bare
    assert found("\n".join(["M" * 64, *bare, "more"])) == bare


def test_longest_url_rule_wins(spark):
    urls = [None, "", "x", "http://ORG/", "http://a.example.org/es/1?q", "https://example.org/en/12#x",
            "http://example.org", "http://b.c.com/fr/", "http://com/de/1", "http://notexample.org/es/", "a://b://c"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, urls[4]), (3, urls[3])], "page_id long, url string")
    rules = spark.createDataFrame(list(PAGE_RULES), "host string, path string, verdict string")
    got = sorted((r.page_id is None, r.page_id or 0, r.rule) for r in filter_urls(pages, rules).collect())
    want = [None, None, None, "org/", "example.org/es/", "example.org/en/1", None, "com/fr/", "com/de/", "org/", None]
    expected = [(False, i, r) for i, r in enumerate(want)] + [(False, 3, "org/"), (True, 0, "example.org/es/")]
    assert got == sorted(expected)


def test_token_files_give_back_every_text(spark, make_docs):
    from tokenizers import Tokenizer

    texts = ODD + [(9, "It's 'still x\u0302, éé don't"), (8, "ΑΣ \u0130x １２ab"), (7, "a<|endoftext|>b")]
    folder = new_folder(spark, "tokens")
    write_tokens(make_docs(texts), folder)
    plain = Tokenizer.from_file(default_tokenizer())
    ids = sorted((str(i), [*plain.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in texts)
    assert sorted((str(r.doc_id), list(r.tokens)) for r in spark.read.parquet(folder).collect()) == ids
    start = 0
    for row in sorted(read_positions(spark, folder).collect(), key=lambda r: r.start):
        assert row.start == start
        start += row.n_tokens
    histogram = length_histogram(make_docs(texts))
    kept = limit_totals(histogram, [3]).first()
    assert kept.tokens_kept == sum(min(3, len(t)) for _, t in ids)
    assert kept.docs_within == sum(len(t) <= 3 for _, t in ids)


def test_wide_spaces_leave_other_words_alone():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(default_tokenizer())
    text = "cat \u00a0 dog 10\u00a0000 end"
    ids, counts = WordEncoder(default_tokenizer()).encode(pa.array([text, "dog"]))
    want = [plain.encode(t, add_special_tokens=False).ids for t in (text, "dog")]
    assert (ids.tolist(), counts.tolist()) == (want[0] + want[1], [len(w) for w in want])


def test_first_copy_of_a_line_stays(make_docs):
    line = "one two  three four five"
    docs = make_docs([(2, f"a\n{line}"), (1, f"{line.upper()}\nb"), (3, None), (4, f"x\n{line}\ny\n{line}"), (None, line)])
    got = {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in drop_repeated_lines(docs).collect()}
    size = len(line)
    assert got == {
        1: (f"{line.upper()}\nb", []), 2: ("a", [(2, 2 + size)]), 3: (None, []),
        4: ("x\ny", [(2, 2 + size), (5 + size, 5 + 2 * size)]), None: ("", [(0, size)]),
    }


def test_short_lines_and_lines_without_spaces_go_too(make_docs):
    docs = make_docs([(1, "Yes.\n\n版权所有不得转载"), (2, "版权所有不得转载\n\nyes.\nno")])
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == {1: "Yes.\n\n版权所有不得转载", 2: "\nno"}


def test_one_of_equal_rows_keeps_its_lines(make_docs):
    docs = make_docs([(1, "a\nb"), (1, "a\nb"), (None, "c"), (None, "c"), (None, "c")])
    got = sorted((str(r.doc_id), r.text, r.n_removed) for r in drop_repeated_lines(docs).collect())
    assert got == [("1", "", 2), ("1", "a\nb", 0), ("None", "", 1), ("None", "", 1), ("None", "c", 0)]


@pytest.mark.parametrize("few, levels", [(1, 4), (3, 0), (16, 2)])
def test_close_fingerprints_are_linked_in_every_shard(spark, monkeypatch, few, levels):
    monkeypatch.setattr(simhash, "TREE_LEVELS", levels)
    pick = random.Random(2)
    points = {0}
    for _ in range(60):
        at = pick.getrandbits(64)
        for _ in range(pick.randint(1, 15)):
            points.add(at - (1 << 64) * (at >> 63))
            at ^= (1 << pick.randrange(64)) | (1 << pick.randrange(64))
    values = np.array(sorted(points))
    root = values.copy()
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    while not (new := np.where(close, root[None, :], np.iinfo(np.int64).max).min(1)).tolist() == root.tolist():
        root = new
    frame = spark.createDataFrame([(int(v),) for v in values], "fingerprint long")
    found = {r.node: r.root for r in connected_components(simhash.close_fingerprints(frame)).collect()}
    assert [found.get(int(v), int(v)) for v in values] == root.tolist()
    # Runs of every length, in this process as the sizes are patched here.
    monkeypatch.setattr(simhash, "FEW", few)
    monkeypatch.setattr(simhash, "DIRECT_PAIRS", 500)
    runs = pd.DataFrame({"part": 0, "bits": np.arange(len(values)) // 40, "fingerprint": values, "home": True})
    linked = pd.concat(simhash._links(runs, 2))
    joined = {r.node: r.root for r in connected_components(spark.createDataFrame(linked)).collect()}
    near = [(a, b) for k in range(0, len(values), 40) for a in values[k : k + 40] for b in values[k : k + 40]
            if np.bitwise_count(a ^ b) <= 2]
    least = {int(v): int(v) for v in values}
    for _ in values:
        for a, b in near:
            least[int(a)] = min(least[int(a)], least[int(b)])
    assert all(joined.get(v, v) == least[v] for v in least)


def test_fingerprints_equal_a_plain_count():
    texts = ["", None, "one", "One two", "a b c d e f g", "Éa\u00a0b c  d\te\nf", "x y z " * 40]
    for text in texts:
        words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
        words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in words]
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
        wanted = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) % (1 << 64) == wanted


def test_one_near_duplicate_stays(make_docs):
    rows = [(3, "A b c"), (2, "a  b C"), (2, "a  b C"), (1, "other words here"), (6, None), (5, "")]
    kept = simhash.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted(r.doc_id for r in kept) == [1, 2, 5]


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 150])
def test_benchmark_passages_are_found(spark, make_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    pick = random.Random(4)
    words = "ab c de É x1".split()
    items = [(i, " ".join(pick.choices(words, k=n))) for i, n in enumerate([2, 5, 13, 20, 40])] + [(9, "?"), (8, None)]
    docs = [(i, "".join(w + pick.choice(" ,\n") for w in pick.choices([*words, "DE"], k=pick.randint(0, 60)))) for i in range(30)]
    docs += [(40, f"zz {items[4][1].upper()} zz"), (41, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {}
    for i, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.row.doc_id: r for r in benchmark_matches(make_docs(docs), benchmark).collect()}
    for i, text in docs:
        w, hit, names = split(text), set(), set()
        for k in range(len(w)):
            for window, owners in windows.items():
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= owners
        assert (found[i].n_words, {p for s in found[i].spans for p in range(*s)}, found[i]["items"]) == (
            len(w), hit, sorted(names)
        )
    assert 40 not in {r.doc_id for r in drop_contaminated(make_docs(docs), benchmark).collect()}


def test_equal_windows_share_a_seed():
    pick = random.Random(5)
    text = lambda n: pick.choices([f"w{i}" for i in range(400)], k=n)
    shared = text(13)
    texts = [[*text(pick.randint(0, 50)), *shared, *text(pick.randint(0, 50))] for _ in range(40)] + [text(12), []]
    seeds, owner = decontamination.window_seeds(pa.array([" ".join(t) for t in texts]), 13)
    by_text = [set(seeds[owner == i].tolist()) for i in range(len(texts))]
    assert set.intersection(*by_text[:40]) and not by_text[40] and not by_text[41]
    assert len(seeds) < sum(len(t) for t in texts) / 2


@pytest.mark.parametrize("max_pieces", [0, 5000])
@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_go(make_docs, keep_first, max_pieces):
    pick, size = random.Random(1), 20
    parts = ["".join(pick.choices("ab é", k=60)) for _ in range(6)]
    rows = [(i, "".join(pick.choice(parts)[: pick.randint(10, 60)] for _ in range(pick.randint(0, 8)))) for i in range(40)]
    rows += [(60, "ab" * 100), (61, "a" * 90), (62, None), (63, ""), (64, "ab" * 100)]
    places = collections.defaultdict(list)
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - size + 1):
            places[data[k : k + size]].append((i, k))
    cut = remove_repeats(make_docs(rows), size, keep_first, gram=5, max_pieces=max_pieces)
    kept = {r.doc_id: bytes(r.kept) for r in cut.collect()}
    for i, text in rows:
        data = (text or "").encode()
        gone = {
            p for k in range(len(data) - size + 1) for p in range(k, k + size)
            if (places[data[k : k + size]][0] != (i, k) if keep_first else len(places[data[k : k + size]]) > 1)
        }
        assert kept[i] == bytes(b for p, b in enumerate(data) if p not in gone)
    assert string_ranks(np.frombuffer(b"abab", np.uint8), 2).tolist() == [0, 1, 0]


@pytest.fixture()
def many_ranges(spark):
    """Keeps small sort ranges apart, as on a large table."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield spark
    spark.conf.set(name, before)


def test_urls_of_any_length_get_their_rule(many_ranges):
    spark = many_ranges
    rules = spark.createDataFrame(list(PAGE_RULES), "host string, path string, verdict string")
    tail = "x" * 200_000
    urls = [f"http://a{i}.example.org/es/{tail}" for i in range(12)] + [f"http://{'a.' * 100_000}com/de/{tail}"]
    urls += [f"http://{tail}.org/fr/", f"http://com{tail}/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.rule for r in filter_urls(pages, rules).select("page_id", "rule").collect()}
    assert found == {**{i: "example.org/es/" for i in range(12)}, 12: "com/de/", 13: "org/", 14: None}
    nothing = filter_urls(pages, rules.limit(0)).select("rule", "verdict").distinct().collect()
    assert [tuple(r) for r in nothing] == [(None, "allow")]


def test_very_many_lines_take_little_time(make_docs):
    lines = [f"line {i}" for i in range(100_000)]
    docs = make_docs([(1, "\n".join(lines)), (2, "\n".join(lines)), (3, "new\n" + lines[7])])
    docs = docs.selectExpr("*", "'x' AS Removed", "1 AS row_number", "2 AS gone_lines")
    began = time.monotonic()
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in drop_repeated_lines(docs).collect()}
    assert time.monotonic() - began < 60
    assert found == {1: (100_000, 0, "\n".join(lines)), 2: (100_000, 100_000, ""), 3: (2, 1, "new")}


def test_lines_equal_plain_removal(make_docs):
    pick = random.Random(8)
    parts = ["a b", "A  b", "", " ", "long line " * 30, "é", "\t", "x", "y\r"]
    rows = [(i, "\n".join(pick.choices(parts, k=pick.randint(0, 9)) + [f"own {i}"])) for i in range(60)]
    seen, wanted = set(), {}
    for i, text in rows:
        kept, at, cut = [], 0, []
        for line in text.split("\n"):
            plain = " ".join(line.lower().split())
            if plain and plain in seen:
                cut.append((at, at + len(line)))
            else:
                kept.append(line)
            seen.add(plain)
            at += len(line) + 1
        wanted[i] = ("\n".join(kept), cut)
    found = drop_repeated_lines(make_docs(rows)).collect()
    assert {r.doc_id: (r.text, [tuple(s) for s in r.removed]) for r in found} == wanted
