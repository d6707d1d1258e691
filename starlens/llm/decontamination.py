"""Benchmark decontamination: verbatim benchmark passages in training documents.

Documents are taken in shards. The start positions of each shard's words are
sorted by the words that follow them (a suffix array), and each run of words
from the benchmark is looked up in that order by binary search.

A benchmark too large for one pass is searched in parts, but only in documents
that may match: those that share with it the least hash of several word runs in
a row, as every two equal windows do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlens.llm.corpus import read_table
from starlens.llm.words import LOWER_ALPHANUMERIC, recoded, slices, split_words
from starlens.storage import checkpointed

#: Words of a benchmark item that in a row make a match. Shorter items count whole.
WINDOW_WORDS = 13

#: Least percentage of a document's words inside matches that makes it contaminated.
MIN_HIT_PERCENT = 5

#: Benchmark text sent to the executors at a time. A larger benchmark takes several
#: passes over the documents that may hold any of it.
BLOCK_BYTES = 32 << 20

#: Words hashed together to tell which documents these are.
SEED_WORDS = 7

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


class Matches(NamedTuple):
    """Matches in a shard: word positions ``start`` to ``end``, and the window matched."""

    start: np.ndarray
    end: np.ndarray
    window: np.ndarray


class Benchmark:
    """The word windows of some benchmark items, each distinct one once."""

    def __init__(self, items: list[tuple[str, str]], window_words: int = WINDOW_WORDS):
        self.window_words = window_words
        self.names = np.array([name for name, _ in items], object)
        words = split_words(recoded(pa.array([text for _, text in items], pa.string()), LOWER_ALPHANUMERIC))
        self.vocabulary = words.vocabulary
        windows: dict[bytes, dict[int, None]] = {}
        for item, (first, last) in enumerate(zip(words.bounds, words.bounds[1:])):
            codes = words.index[first:last].astype(np.int32) + 1
            for at in range(max(1, len(codes) - window_words + 1) if len(codes) else 0):
                windows.setdefault(codes[at : at + window_words].tobytes(), {})[item] = None
        self.windows = list(windows)
        self._holders = [np.fromiter(items, np.int64) for items in windows.values()]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window's length, and the least and greatest sort key that start with it."""
        size = 4 * self.window_words
        codes = [np.frombuffer(w, np.int32).astype(">i4").tobytes() for w in self.windows]
        low, high = ([c.ljust(size, fill) for c in codes] for fill in (b"\0", b"\xff"))
        return np.array([len(c) // 4 for c in codes], np.int64), np.array(low, f"S{size}"), np.array(high, f"S{size}")

    def items_of(self, windows: np.ndarray) -> list[str]:
        """Sorted names of the items that have any of ``windows``."""
        if not len(windows):
            return []
        return sorted(set(self.names[np.concatenate([self._holders[w] for w in np.unique(windows)])]))

    def search(self, codes: np.ndarray, text_ends: np.ndarray) -> Matches:
        """All places in a shard where a window occurs within one text.

        ``codes`` has a number per word, 0 for words the benchmark lacks;
        ``text_ends`` the end of the text that each word is in.
        """
        none = np.array([], np.int64)
        if not self.windows or not len(codes):
            return Matches(none, none, none)
        sizes, low, high = self._bounds
        # A match has known words only and lies within a text: all other
        # suffixes are left out before sorting.
        stops = np.where(codes == 0, np.arange(len(codes)), len(codes))
        reach = np.minimum(np.minimum.accumulate(stops[::-1])[::-1], text_ends) - np.arange(len(codes))
        starts = np.flatnonzero(reach >= sizes.min())
        if not len(starts):
            return Matches(none, none, none)
        place = np.arange(self.window_words)
        padded = np.concatenate([codes, np.zeros(self.window_words, codes.dtype)])
        following = np.where(place < reach[starts, None], padded[starts[:, None] + place], 0)
        keys = following.astype(">i4").view(f"S{4 * self.window_words}").ravel()
        order = np.argsort(keys, kind="stable")
        suffixes, keys = starts[order], keys[order]
        first, last = np.searchsorted(keys, low, "left"), np.searchsorted(keys, high, "right")
        counts = last - first
        window = np.repeat(np.arange(len(low)), counts)
        at = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return Matches(suffixes[at], suffixes[at] + sizes[window], window)


class Finding(NamedTuple):
    """What a text shares with the benchmark; ``spans`` are merged (start, end) word positions."""

    n_words: int
    spans: list[tuple[int, int]]
    items: list[str]


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.concatenate([[True], starts[1:] > reach[:-1]]))
    return list(zip(starts[new].tolist(), reach[np.append(new[1:], len(reach)) - 1].tolist()))


def find_matches(texts: pa.Array, benchmark: Benchmark) -> Iterator[Finding]:
    """One finding per text, in order; a null text has no words."""
    for _, shard in slices(texts):
        words = split_words(recoded(shard, LOWER_ALPHANUMERIC))
        known = pc.fill_null(pc.index_in(words.vocabulary, value_set=benchmark.vocabulary), -1)
        codes = (known.to_numpy() + 1)[words.index]
        counts = np.diff(words.bounds)
        found = benchmark.search(codes, np.repeat(words.bounds[1:], counts))
        text = np.searchsorted(words.bounds, found.start, "right") - 1
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(shard) + 1))
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a == b:
                yield Finding(int(counts[i]), [], [])
                continue
            own, first = order[a:b], words.bounds[i]
            spans = _merged(found.start[own] - first, found.end[own] - first)
            yield Finding(int(counts[i]), spans, benchmark.items_of(found.window[own]))


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _add_findings(items: list[tuple[str, str]], window_words: int, names_out: list[str]):
    """Adds what the ``items`` match to n_words, spans and items; returns columns ``names_out``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = Benchmark(items, window_words)
        for batch in batches:
            n_words, spans, names = [], [], []
            before = zip(batch.column("spans").to_pylist(), batch.column("items").to_pylist())
            for found, (old_spans, old_items) in zip(find_matches(batch.column("text"), benchmark), before):
                both = [*found.spans, *((s["start"], s["end"]) for s in old_spans)]
                merged = _merged(*np.array(both).T) if old_spans and found.spans else both
                n_words.append(found.n_words)
                spans.append([{"start": a, "end": b} for a, b in merged])
                names.append(sorted({*found.items, *old_items}))
            columns = {n: batch.column(n) for n in batch.schema.names}
            columns |= {
                "n_words": pa.array(n_words, pa.int64()),
                "spans": pa.array(spans, _SPANS),
                "items": pa.array(names, pa.list_(pa.string())),
            }
            yield pa.RecordBatch.from_pydict({n: columns[n] for n in names_out})

    return run


def window_seeds(texts: pa.Array, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of all windows in ``texts`` (no nulls), and the text that each is in.

    A window's seed is the least hash of ``SEED_WORDS`` words in a row within it.
    Equal windows have equal seeds. Neighbours mostly share theirs, which is then
    given once, so that seeds are far fewer than windows.
    """
    words = split_words(recoded(texts, LOWER_ALPHANUMERIC))
    run = min(SEED_WORDS, window_words)
    hashes = np.fromiter(map(xxh64_intdigest, words.vocabulary.to_pylist()), np.uint64, len(words.vocabulary))
    codes = hashes[words.index]
    n_windows = max(0, len(codes) - window_words + 1)
    runs = np.zeros(max(0, len(codes) - run + 1), np.uint64)
    for place in range(run):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[place : place + len(runs)]
    runs ^= runs >> np.uint64(32)
    seeds = runs[:n_windows]
    for place in range(1, window_words - run + 1):
        seeds = np.minimum(seeds, runs[place : place + n_windows])
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[:n_windows]
    whole = np.arange(n_windows) + window_words <= words.bounds[text + 1]
    # Neighbours with the same seed stand in a row.
    new = np.ones(n_windows, bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1]) | ~whole[:-1]
    return seeds[whole & new].view(np.int64), text[whole & new]


def _text_seeds(window_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column("text")):
                seeds, text = window_seeds(texts, window_words)
                keys = batch.column("key").take(pa.array(text + first))
                yield pa.RecordBatch.from_arrays([pa.array(seeds), keys], names=["seed", "key"])

    return run


def _sharing_seeds(texts: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Keys (hashes) of the ``texts`` that share a window's seed with any of ``items``."""
    text_seeds, item_seeds = (
        df.select("text", F.xxhash64("text").alias("key")).mapInArrow(_text_seeds(window_words), "seed long, key long")
        for df in (texts, items)
    )
    return text_seeds.join(item_seeds.select("seed").distinct(), "seed", "left_semi").select("key").distinct()


def _search(found: DataFrame, items: DataFrame, n_blocks: int, window_words: int, with_text: bool) -> DataFrame:
    """Adds to ``found`` what its texts share with ``items``, taken in ``n_blocks`` parts."""
    for k in range(n_blocks):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n_blocks)) == k)
        # About BLOCK_BYTES.
        block = [(r.name, r.text) for r in part.collect()]
        # Cut between passes, so that a task holds one block at a time.
        found = checkpointed(found) if k else found
        names = [n for n in found.columns if n != "text" or with_text or k + 1 < n_blocks]
        found = found.mapInArrow(_add_findings(block, window_words, names), found.select(*names).schema)
    return found


def _n_blocks(items: DataFrame) -> int:
    return max(1, -(-(items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES))


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    with_text: bool = False,
) -> DataFrame:
    """What each text of ``docs`` shares with the benchmark, one row per input row.

    ``row`` is a struct of the other columns of ``docs`` and ``text`` (if asked
    for) the text itself. ``n_words``; ``spans``, the longest runs of words
    covered by matches, as (start, end) in words; ``items``, the ids of the
    items matched. Words are runs of letters, digits and characters beyond
    ASCII, compared without regard to the case of A-Z. A null text has no words;
    items without words match nothing.

    A benchmark of more than ``BLOCK_BYTES`` is searched in parts. All documents
    are then read for the items shorter than a window; for the others only those
    that may hold one of their windows.
    """
    found = docs.select(
        F.struct(*(F.col(c) for c in docs.columns if c != text_column)).alias("row"),
        F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    items = benchmark.where(F.col(item_text_column).isNotNull()).select(
        F.coalesce(F.col(item_id_column).cast("string"), F.lit("null")).alias("name"),
        F.col(item_text_column).alias("text"),
    )
    n_blocks = _n_blocks(items)
    if n_blocks == 1:
        return _search(found, items, 1, window_words, with_text)
    is_short = F.regexp_count("text", F.lit(_WORD)) < window_words
    short, long = items.where(is_short), items.where(~is_short)
    found = _search(found, short, _n_blocks(short), window_words, with_text=True)
    candidates = checkpointed(_sharing_seeds(found, long, window_words))
    same = F.xxhash64("text") == F.col("key")
    searched = _search(found.join(candidates, same, "left_semi"), long, _n_blocks(long), window_words, with_text)
    return found.join(candidates, same, "left_anti").select(*searched.columns).union(searched)


def _is_contaminated(hit: str = "n_hit", words: str = "n_words"):
    return (F.col(hit) > 0) & (100 * F.col(hit) >= MIN_HIT_PERCENT * F.col(words))


def _with_hits(matches: DataFrame) -> DataFrame:
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return matches.withColumn("n_hit", covered).withColumn("contaminated", _is_contaminated())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those of which benchmark matches cover ``MIN_HIT_PERCENT`` or more.

    Options are those of :func:`benchmark_matches`.
    """
    text_column = options.get("text_column", "text")
    found = _with_hits(benchmark_matches(docs, benchmark, with_text=True, **options))
    columns = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in docs.columns]
    return found.where("not contaminated").select(*columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items in every row of ``documents``."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = _with_hits(benchmark_matches(docs, read_table(spark, folder, "benchmark")))
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )
