"""Long byte strings that a corpus holds more than once.

Every string of ``length`` bytes is assigned to its anchor, the least hash among
its short grams; equal strings have equal anchors. Anchors that occur once rule
out most of the text. What is left is cut into pieces with one anchor each, and
pieces that share an anchor are compared in one suffix array: strings that are
equal stand next to each other there, in order of position, so the neighbours of
each give its earlier and its later match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starlens.llm.corpus import read_table
from starlens.storage import new_folder, shared_root

#: Bytes of a string that must not occur twice.
LENGTH = 400

#: Bytes of the grams from which anchors are chosen.
GRAM = 50

#: Text in one suffix array.
BLOCK_BYTES = 1 << 20

#: Anchors with more different pieces than this are compared by string hashes
#: instead, which spreads them over many tasks.
MAX_PIECES = 5_000

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=_U64) | _U64(1)


class RollingHash:
    """64-bit hashes of all strings of some length in ``data``."""

    _powers = _inverse = np.ones(1, _U64)

    def __init__(self, data: np.ndarray):
        if len(self._powers) <= len(data):
            size = 1 << int(len(data)).bit_length()
            for name, base in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, _U64)
                steps[0] = 1
                setattr(RollingHash, name, np.cumprod(steps, dtype=_U64))
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(_BYTE_CODES[data] * self._powers[: len(data)], out=self._sums[1:])

    def between(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the strings from ``start`` to ``end``."""
        h = (self._sums[end] - self._sums[start]) * self._inverse[: len(self._sums)][start]
        h ^= h >> _U64(32)
        h *= _U64(0xD6E8FEB86659FD93)
        return h ^ (h >> _U64(32))

    def every(self, length: int) -> np.ndarray:
        """Hashes of the strings of ``length`` bytes at each position."""
        return self.between(slice(0, len(self._sums) - length), slice(length, None))


def _sliding(values: np.ndarray, width: int, best: np.ufunc, filler: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``width`` values in a row."""
    padded = np.full(-(-len(values) // width) * width, filler, _U64)
    padded[: len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = best.accumulate(rows, axis=1).ravel()
    return best(ahead[: len(values) - width + 1], behind[width - 1 : len(values)])


def string_anchors(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string at each position, and the hash of every gram."""
    grams = RollingHash(data).every(gram)
    return _sliding(grams, length - gram + 1, np.minimum, 2**64 - 1), grams


def _anchor_counts(length: int, gram: int) -> Callable:
    """Maps texts to their distinct anchors and whether each occurs twice or more inside."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = length - gram + 1
        for batch in batches:
            values, often = [], []
            for text in batch.column("text"):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                anchors, grams = string_anchors(data, length, gram)
                # A gram is an anchor if it is the least in some string around it.
                around = np.zeros(len(anchors) + 2 * (width - 1), _U64)
                around[width - 1 : width - 1 + len(anchors)] = anchors
                chosen = grams[grams == _sliding(around, width, np.maximum, 0)]
                found, counts = np.unique(chosen, return_counts=True)
                values.append(found.view(np.int64))
                often.append(counts > 1)
            yield pa.RecordBatch.from_pydict(
                {
                    "key": batch.column("key"),
                    "anchors": pa.array(values, pa.list_(pa.int64())),
                    "often": pa.array(often, pa.list_(pa.bool_())),
                }
            )

    return run


def _cut_pieces(length: int, gram: int) -> Callable:
    """Cuts from each text the pieces whose strings share one of its repeated ``anchors``.

    Texts come in order of place. Of equal pieces in a task, only the first
    carries its bytes. ``folds`` says that the anchor occurs twice in the piece,
    without which no two strings of the piece can be equal.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            columns = (batch.column(n) for n in ("key", "first", "text", "anchors"))
            for key, first_id, text, repeated in zip(*columns):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                anchors, grams = string_anchors(data, length, gram)
                first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
                last = np.append(first[1:], len(anchors)) - 1
                wanted = np.isin(anchors[first], repeated.values.to_numpy().view(_U64))
                first, last = first[wanted], last[wanted]
                ids, pieces, folds = [], [], []
                for a, b in zip(first.tolist(), last.tolist()):
                    piece = data[a : b + length].tobytes()
                    piece_id = xxh3_64_intdigest(piece)
                    ids.append(piece_id)
                    pieces.append(None if piece_id in seen else piece)
                    seen.add(piece_id)
                    folds.append(np.count_nonzero(grams[a : b + length - gram + 1] == anchors[a]) > 1)
                yield pa.RecordBatch.from_pydict(
                    {
                        "key": pa.repeat(key, len(first)),
                        "first": pa.repeat(first_id, len(first)),
                        "start": pa.array(first, pa.int64()),
                        "last": pa.array(last - first, pa.int64()),
                        "anchor": pa.array(anchors[first].view(np.int64)),
                        "piece_id": pa.array(np.array(ids, _U64).view(np.int64)),
                        "folds": pa.array(folds, pa.bool_()),
                        "piece": pa.array(pieces, pa.binary()),
                    }
                )

    return run


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all strings of ``length`` bytes in sorted order; equal strings have equal ranks.

    Ranks of shorter strings are combined, as many as fit into 64 bits, until
    they span ``length``.
    """
    if len(data) < length:
        return np.zeros(0, _U64)
    rank, span, bits = data, 1, 8
    while span < length:
        fit = 64 // bits
        reach = min(length, span * fit)
        size = len(data) - reach + 1
        joined = np.zeros(size, _U64)
        for at in range(0, reach, span):
            # The last one overlaps the one before it if it would reach too far.
            at = min(at, reach - span)
            joined = (joined << _U64(bits)) | rank[at : at + size]
        order = np.argsort(joined)
        ordered = joined[order]
        rank = np.empty(len(joined), _U64)
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])[: len(order)])
        span, bits = reach, max(1, len(data).bit_length())
    return rank


def matched_strings(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether each string of the joined ``pieces`` has an earlier and a later match in them.

    Strings that reach over the end of a piece have none.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces], np.int64)
    ends = np.repeat(np.cumsum(sizes), sizes)
    starts = np.flatnonzero(np.arange(len(data)) + length <= ends)
    rank = string_ranks(data, length)[starts]
    order = np.argsort(rank, kind="stable")  # a suffix array; equal strings by position
    same = rank[order][1:] == rank[order][:-1]
    earlier, later = np.zeros(len(data), bool), np.zeros(len(data), bool)
    earlier[starts[order[1:][same]]] = True
    later[starts[order[:-1][same]]] = True
    return earlier, later


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    """(first, last) positions of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return [{"first": int(a), "last": int(b) - 1} for a, b in zip(edges[::2], edges[1::2])]


_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _compare_pieces(length: int, keep_first: bool) -> Callable:
    """Finds repeated strings among pieces that come sorted by anchor and place.

    Of equal pieces the first counts.
    """

    def matches(ids: list[int], pieces: list[bytes]) -> pa.RecordBatch:
        earlier, later = matched_strings(pieces, length)
        found = earlier if keep_first else earlier | later
        parts = np.split(found, np.cumsum([len(p) for p in pieces])[:-1])
        return pa.RecordBatch.from_pydict(
            {"piece_id": pa.array(ids, pa.int64()), "runs": pa.array([_runs(p) for p in parts], _RUNS)}
        )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, pieces, size, anchor, seen = [], [], 0, None, set()
        for batch in batches:
            for new, piece_id, piece in zip(*(batch.column(n).to_pylist() for n in ("anchor", "piece_id", "piece"))):
                if new != anchor:
                    seen = set()
                    if size >= BLOCK_BYTES:
                        yield matches(ids, pieces)
                        ids, pieces, size = [], [], 0
                    anchor = new
                if piece_id in seen:
                    continue
                seen.add(piece_id)
                size += len(piece)
                ids.append(piece_id)
                pieces.append(piece)
        if pieces:
            yield matches(ids, pieces)

    return run


def _string_hashes(length: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece_id, piece, place in zip(*(batch.column(n) for n in ("piece_id", "piece", "place"))):
                hashes = RollingHash(np.frombuffer(piece.as_buffer(), np.uint8)).every(length).view(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "piece_id": pa.repeat(piece_id, len(hashes)),
                        "place": pa.repeat(place, len(hashes)),
                        "at": pa.array(np.arange(len(hashes))),
                        "hash": pa.array(hashes),
                    }
                )

    return run


def _compare_hashes(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """As :func:`_compare_pieces`, for anchors with very many pieces: one row per string."""
    place = pieces.schema["place"].dataType.simpleString()
    strings = pieces.select("piece_id", "piece", "place").mapInArrow(
        _string_hashes(length), f"piece_id long, place {place}, at long, hash long"
    )
    spot = F.struct("place", "at")
    seen = strings.groupBy("hash").agg(F.min(spot).alias("first"), F.count("*").alias("n")).where("n > 1")
    found = strings.join(seen, "hash")
    found = found.where(spot != F.col("first")) if keep_first else found
    run = F.struct(F.col("at").alias("first"), F.col("at").alias("last"))
    return found.groupBy("piece_id").agg(F.collect_list(run).alias("runs"))


def _remove(length: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, whole, runs in zip(*(batch.column(n) for n in ("text", "whole", "runs"))):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                edge = np.zeros(len(data) + 1, np.int32)
                if whole.as_py():
                    edge[[0, -1]] = 1, -1
                elif runs.is_valid:
                    first, last = (runs.values.field(n).to_numpy() for n in ("first", "last"))
                    np.add.at(edge, first, 1)
                    np.add.at(edge, last + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append([{"start": r["first"], "end": r["last"] + 1} for r in _runs(gone)])
                kept.append(data[~gone].tobytes())
            spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "n_bytes": pc.binary_length(batch.column("text")).cast(pa.int64()),
                    "removed": pa.array(removed, spans),
                    "kept": pa.array(kept, pa.binary()),
                }
            )

    return run


def remove_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    keep_first: bool = True,
    gram: int = GRAM,
    max_pieces: int = MAX_PIECES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cuts from each text what strings of ``length`` bytes cover that occur elsewhere too.

    With ``keep_first`` the earliest occurrence stays, by id (nulls last), text
    hash and position; otherwise all occurrences go. Returns one row per input
    row: its id, ``n_bytes``, ``removed`` (start and end of each run of bytes cut)
    and ``kept``, the other bytes joined. Texts are UTF-8 bytes, null is empty;
    a cut can fall inside a character. Strings are judged on the texts as they
    come. Rows that share id and text share their result.

    Texts are told apart by two 64-bit hashes, pieces by one beside their anchor,
    other strings by their bytes or, for anchors with more than ``max_pieces``
    pieces, by one.
    """
    spark = docs.sparkSession
    shared_root(spark)
    key = F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    ).select("id", key.alias("key"), "text")
    key_type, id_type = (rows.schema[n].dataType.simpleString() for n in ("key", "id"))
    long_rows = rows.where(F.length("text") >= length)

    place = F.struct(F.col("id").isNull().alias("no_id"), "id")
    copies = (
        long_rows.groupBy("key").agg(F.count("*").alias("copies"), F.min(place).alias("first")).where("copies > 1")
    )
    place_type = copies.schema["first"].dataType.simpleString()
    # One row per distinct text from here on.
    anchor_folder, piece_folder = new_folder(spark, "anchors"), new_folder(spark, "pieces")
    long_rows.select("key", "text").mapInArrow(
        _anchor_counts(length, gram), f"key {key_type}, anchors array<long>, often array<boolean>"
    ).groupBy("key").agg(F.first("anchors").alias("anchors"), F.first("often").alias("often")).write.parquet(
        anchor_folder
    )
    anchors = spark.read.parquet(anchor_folder).select("key", F.explode(F.arrays_zip("anchors", "often")).alias("x"))
    anchors = anchors.select("key", F.col("x.anchors").alias("anchor"), F.col("x.often").alias("often"))
    repeated = (
        anchors.groupBy("anchor")
        .agg(F.sum(F.when(F.col("often"), 2).otherwise(1)).alias("n"))
        .where("n > 1")
        .select("anchor")
    )
    wanted = anchors.join(repeated, "anchor").groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    texts = long_rows.groupBy("key").agg(F.first("text").alias("text"), F.min(place).alias("first"))
    texts.join(wanted, "key").sortWithinPartitions("first", "key").mapInArrow(
        _cut_pieces(length, gram),
        f"key {key_type}, first {place_type}, start long, last long, anchor long, piece_id long, folds boolean, piece binary",
    ).write.parquet(piece_folder)

    owners = spark.read.parquet(piece_folder)
    spot = F.struct("first", "key", "start")
    pieces = owners.where("piece is not null").select("anchor", "piece_id", "piece", spot.alias("place"))
    per_anchor = (
        owners.groupBy("anchor", "piece_id")
        .agg(F.max("folds").alias("folds"))
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), F.max("folds").alias("folds"))
    )
    crowded = per_anchor.where(F.col("n") > max_pieces).select("anchor").checkpoint()
    any_crowded = not crowded.isEmpty()
    usual = pieces
    if any_crowded:
        # Joined by its complement: rows partitioned by the anchor itself would count as
        # repartitioned below, and Spark may still split the partitions of a join.
        complement = F.bitwise_not("anchor")
        usual = pieces.join(crowded.select(complement.alias("other")), complement == F.col("other"), "left_anti")
    # An anchor whose pieces are all equal has nothing to compare, unless they fold.
    differing = per_anchor.where("n > 1 or folds").select("anchor")
    matches = (
        # A semi-join keeps the partitions of its left side.
        usual.repartition("anchor")
        .join(differing, "anchor", "left_semi")
        .sortWithinPartitions("anchor", "place")
        .select("anchor", "piece_id", "piece")
        .mapInArrow(_compare_pieces(length, keep_first), "piece_id long, runs array<struct<first: long, last: long>>")
    )
    if any_crowded:
        rest = (
            pieces.join(crowded, "anchor", "left_semi")
            .groupBy("anchor", "piece_id")
            .agg(F.first("piece").alias("piece"), F.min("place").alias("place"))
        )
        matches = matches.union(_compare_hashes(rest, length, keep_first))

    # A piece with several owners repeats as a whole, except its first owner's if that one stays.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("last")))
    shared = (
        owners.groupBy("piece_id").agg(F.count("*").alias("owners"), F.min(spot).alias("place")).where("owners > 1")
    ).select("piece_id", "place")
    runs = (
        owners.select("key", "start", "piece_id", whole.alias("whole"), spot.alias("spot"))
        .join(matches, "piece_id", "left")
        .join(shared, "piece_id", "left")
        .select(
            "key",
            "start",
            F.when(
                F.col("place").isNotNull() & (F.lit(not keep_first) | (F.col("spot") != F.col("place"))), F.col("whole")
            ).otherwise(F.col("runs")).alias("runs"),
        )
        .select("key", "start", F.explode("runs").alias("run"))
        .groupBy("key")
        .agg(
            F.collect_list(
                F.struct(
                    (F.col("start") + F.col("run.first")).alias("first"),
                    (F.col("start") + F.col("run.last")).alias("last"),
                )
            ).alias("runs")
        )
    )
    is_later = F.lit(not keep_first) | (place != F.col("first"))
    judged = (
        rows.join(copies.select("key", "first"), "key", "left")
        .join(runs, "key", "left")
        .select("id", "text", F.coalesce(F.col("first").isNotNull() & is_later, F.lit(False)).alias("whole"), "runs")
    )
    cut = judged.mapInArrow(
        _remove(length), f"id {id_type}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    return cut.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of ``documents`` without any string found twice."""
    cut = remove_repeats(read_table(spark, folder, "documents"), keep_first=False)
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
