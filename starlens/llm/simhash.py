"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A fingerprint bit is set if it is set in most hashes of the text's word runs, so
texts that share most runs differ in few bits. The tree splits fingerprints by
their distance from chosen points: fingerprints within ``r`` bits of each other
have distances from any point that differ by ``r`` at most, so only those near a
boundary have to be looked up on both sides.

Every level of the tree copies more fingerprints, so the tree that deals them to
shards has few levels at any size. Within a shard they are dealt on by their
bits: cut into ``r + 2`` blocks, two fingerprints that differ in ``r`` bits agree
in two blocks at least, so it is enough to compare those that share two blocks.
Where very many do, a tree of their own leads to the close ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starlens.llm.corpus import read_table
from starlens.operators.components import connected_components
from starlens.storage import shared_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

#: The tree that deals fingerprints to shards is fitted on at most this many.
SAMPLE_SIZE = 20_000

#: Levels of that tree. Each makes about 1.5 times as many copies.
TREE_LEVELS = 2

#: Up to this many fingerprints that share two blocks are compared one by one.
FEW = 16

#: Below this many comparisons fingerprints are compared directly.
DIRECT_PAIRS = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text; 0 without words.

    A text of fewer words than a shingle has is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = np.array([xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    most = 2 * bits.sum(0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.int64())],
                ["id", "text_key", "fingerprint"],
            )

    return run


class Node(NamedTuple):
    """Splits at ``radius`` from ``point``; ``inner`` and ``outer`` are nodes or shard numbers."""

    point: int
    radius: int
    inner: Node | int
    outer: Node | int


def _distance(points: np.ndarray, point: int) -> np.ndarray:
    return np.bitwise_count(points ^ np.int64(point)).astype(np.int16)


def _vantage(points: np.ndarray, reach: int) -> tuple[int, int] | None:
    """A point of ``points`` and a radius that halve them with few near the boundary."""
    best = None
    for point in points[:: max(1, len(points) // 16)][:16]:
        far = _distance(points, point)
        radius = int(np.median(far))
        if (inside := (far <= radius).mean()) == 1:
            radius -= 1
            inside = (far <= radius).mean()
        if inside in (0, 1):
            continue
        load = (far <= radius + reach).mean() ** 2 + (far > radius - reach).mean() ** 2
        if best is None or load < best[0]:
            best = (load, int(point), radius)
    return best and best[1:]


def _fit(sample: np.ndarray, depth: int, reach: int) -> Node | int:
    """A tree of at most ``depth`` levels; its shards are numbered from left to right."""
    shards = iter(range(1 << depth))

    def grow(points: np.ndarray, levels: int) -> Node | int:
        split = _vantage(points, reach) if levels and len(points) > 1 else None
        if split is None:
            return next(shards)
        near = _distance(points, split[0]) <= split[1]
        return Node(*split, grow(points[near], levels - 1), grow(points[~near], levels - 1))

    return grow(sample, depth)


def _shards_of(tree: Node | int, points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per shard: positions of the points to compare there, and whether it is their home."""
    todo = [(tree, np.arange(len(points)), np.ones(len(points), bool))]
    while todo:
        node, at, home = todo.pop()
        if isinstance(node, int):
            yield node, at, home
            continue
        far = _distance(points[at], node.point)
        for child, visits, inside in (
            (node.inner, far <= node.radius + reach, far <= node.radius),
            (node.outer, far > node.radius - reach, far > node.radius),
        ):
            if visits.any():
                todo.append((child, at[visits], (home & inside)[visits]))


def _close_pairs(members: np.ndarray, others: np.ndarray, points: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """Positions (member, other) of all points within ``reach`` bits, in blocks."""
    todo = [(members, others)]
    while todo:
        own, near = todo.pop()
        split = _vantage(points[own], reach) if len(own) * len(near) > DIRECT_PAIRS else None
        if split is not None:
            far_own, far_near = (_distance(points[x], split[0]) for x in (own, near))
            sides = (
                (own[far_own <= split[1]], near[far_near <= split[1] + reach]),
                (own[far_own > split[1]], near[far_near > split[1] - reach]),
            )
            if sum(len(a) * len(b) for a, b in sides) < 0.9 * len(own) * len(near):
                todo += sides
                continue
        step = max(1, DIRECT_PAIRS // max(1, len(near)))
        for first in range(0, len(own), step):
            block = own[first : first + step]
            i, j = np.nonzero(np.bitwise_count(points[block][:, None] ^ points[near][None, :]) <= reach)
            yield np.stack([block[i], near[j]])


def _linked(members: np.ndarray, points: np.ndarray, reach: int) -> np.ndarray:
    """For each point the least position it is linked to through pairs with ``members``."""
    root = np.arange(len(points))
    for pairs in _close_pairs(np.flatnonzero(members), np.arange(len(points)), points, reach):
        while True:
            a, b = root[pairs[0]], root[pairs[1]]
            if (a == b).all():
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := root[root], root):
                root = up
    return root


def _block_masks(reach: int) -> list[int]:
    """The bits to compare: every two of ``reach + 2`` blocks, as signed numbers."""
    edges = np.linspace(0, 64, reach + 3).astype(int).tolist()
    blocks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    return [(a | b) - (((a | b) >> 63) << 64) for a, b in combinations(blocks, 2)]


def _links(rows: pd.DataFrame, reach: int) -> Iterator[pd.DataFrame]:
    """Links between the close fingerprints of whole runs with equal ``part`` and ``bits``."""
    values, home = rows["fingerprint"].to_numpy(), rows["home"].to_numpy()
    part, bits = rows["part"].to_numpy(), rows["bits"].to_numpy()
    new = np.ones(len(rows), bool)
    new[1:] = (part[1:] != part[:-1]) | (bits[1:] != bits[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(rows))
    small = np.repeat(sizes <= FEW, sizes)
    run = np.cumsum(new)
    for step in range(1, int(sizes[sizes <= FEW].max(initial=0))):
        i = np.flatnonzero(small[step:] & (run[step:] == run[:-step]))
        close = np.bitwise_count(values[i] ^ values[i + step]) <= reach
        i = i[close & (home[i] | home[i + step])]
        yield pd.DataFrame({"a": values[i], "b": values[i + step]})
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        own = values[start : start + size]
        root = _linked(home[start : start + size], own, reach)
        moved = np.flatnonzero(root != np.arange(size))
        yield pd.DataFrame({"a": own[moved], "b": own[root[moved]]})


def close_fingerprints(points: DataFrame, reach: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``reach`` bits.

    Not every close pair is a row: many fingerprints that share their blocks are
    linked to one of them, which keeps a group's rows in proportion to its size.
    The copies made of a fingerprint don't grow with their number, nor does what
    a task holds: only fingerprints that share two blocks have to meet.
    """
    sample = points.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_SIZE).toPandas()
    tree = _fit(sample["fingerprint"].to_numpy(), TREE_LEVELS, reach)
    masks = _block_masks(reach)

    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            for shard, at, home in _shards_of(tree, values, reach):
                for number, mask in enumerate(masks):
                    yield pd.DataFrame(
                        {
                            "part": np.int32(shard * len(masks) + number),
                            "bits": values[at] & np.int64(mask),
                            "fingerprint": values[at],
                            "home": home,
                        }
                    )

    def link(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            if frame.empty:
                continue
            last = frame.iloc[-1]
            same = (frame["part"] == last["part"]) & (frame["bits"] == last["bits"])
            # The last run may go on in the next frame.
            if not same.all() or held and (held[-1].iloc[-1][["part", "bits"]] != last[["part", "bits"]]).any():
                yield from _links(pd.concat([*held, frame[~same]], ignore_index=True), reach)
                held = []
            held.append(frame[same])
        if held:
            yield from _links(pd.concat(held, ignore_index=True), reach)

    placed = points.mapInPandas(place, "part int, bits long, fingerprint long, home boolean")
    runs = placed.repartition("part", "bits").sortWithinPartitions("part", "bits")
    return runs.mapInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per input row: ``id``, ``text_key``, ``fingerprint``, ``component_id`` and ``component``.

    Documents belong together if a chain of fingerprints links them in which
    neighbours differ by ``max_bits`` at most. ``component_id`` is the smallest
    id among them (null if all are null), ``component`` a number of the group.
    Texts that are null or have no words have the fingerprint 0. ``text_key``
    is a hash of the text.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), F.col(text_column).alias("text")
    )
    kind = rows.schema["id"].dataType.simpleString()
    marked = rows.select("id", "text_key", "text").mapInArrow(
        _fingerprints(shingle_words), f"id {kind}, text_key long, fingerprint long"
    ).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    links = close_fingerprints(groups.select("fingerprint"), max_bits).checkpoint()
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    linked = groups.join(roots, "fingerprint")
    ids = linked.groupBy("root").agg(F.min("first_id").alias("least_id"))
    merged = linked.join(ids, "root").select("fingerprint", "root", "least_id")
    components = groups.join(merged, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("component"),
        F.when(F.col("root").isNull(), F.col("first_id")).otherwise(F.col("least_id")).alias("component_id"),
    )
    return marked.join(components, "fingerprint", "left")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of rows that share that id the one whose text has the smallest hash stays.
    Options are those of :func:`near_duplicates`.
    """
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")).alias("first")
    keep = near_duplicates(docs, **options).groupBy("component").agg(first).select(
        F.col("first.id").alias("__id"), F.col("first.text_key").alias("__text_key")
    )
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(text_column) == F.col("__text_key"))
    kept = docs.join(keep, same, "left_semi")
    # What is left more than once repeats both id and text.
    return kept.dropDuplicates([id_column, text_column])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every row of ``documents``."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), "component_id")
