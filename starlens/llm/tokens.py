"""Token ids of documents: a compact file format and exact counts per length.

The files are Parquet with one row per document, in ascending id order unless
the caller gives another, and the columns ``doc_id``, ``n_tokens`` and ``tokens`` (the ids, end id last).
Repeating ids are dictionary-encoded and the rest delta-encoded; row groups are
small and carry page indexes, so a reader of a few documents or of the counts
alone touches little else.
"""

from __future__ import annotations

import json
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starlens.llm.corpus import read_table, running_totals
from starlens.llm.words import slices, split_words
from starlens.storage import new_folder

#: Follows the last token of each document.
END_ID = 1

#: Words, and pieces of words, whose ids a worker keeps; beyond that it starts afresh.
KNOWN_WORDS = 1_000_000
KNOWN_PIECES = 200_000

#: Pieces encoded in one go.
PIECES_AT_ONCE = 1_000

#: New words encoded in one go. Each takes far more memory on the way than its ids do.
WORDS_AT_ONCE = 10_000

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10

#: Characters beyond ASCII that are white space, or that a normalizer may turn into some.
WIDE_SPACE = regex.compile(
    "[%s]" % "".join(c for c in map(chr, range(0x80, 0x10000)) if regex.search(r"\s", unicodedata.normalize("NFKC", c)))
)


def default_tokenizer() -> str:
    """The tokenizer file used unless a caller names another."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _load(path: str) -> tuple[Tokenizer, str | None]:
    """The tokenizer and, if it first cuts words by a pattern, that pattern.

    In that case the tokenizer expects pieces that are already cut and
    normalized, which spares it both steps.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    step = parts.get("pre_tokenizer") or {}
    first, *rest = step.get("pretokenizers") or [step]
    if first.get("type") != "Split" or first["behavior"] != "Removed" or not first["invert"]:
        return Tokenizer.from_file(path), None
    parts |= {"normalizer": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": rest}}
    return Tokenizer.from_str(json.dumps(parts)), first["pattern"].get("Regex")


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    Right for tokenizers that drop white space and never join what it
    separates: a text's ids are then those of its words in order. In the same
    way a word has the ids of the pieces it is cut into, and words that differ
    in marks or capitals share most of these.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._whole = Tokenizer.from_file(path)
        self._tokenizer, pattern = _load(path)
        self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        self._cut = regex.compile(f"{pattern}|\n").findall if pattern else None
        self._forget()

    def _forget(self) -> None:
        self._pieces: dict[str, bytes] = {}
        self._known = pa.array([], pa.string())
        self._ids = np.array([], np.int32)
        self._ends = np.array([0], np.int64)

    def _normalized(self, words: list[str]) -> list[str]:
        normalize = self._whole.normalizer.normalize_str
        # White space in a word, or as a word, would shift the words after it.
        alone = {w: normalize(w) for w in words if WIDE_SPACE.search(w)}
        plain = [w for w in words if w not in alone]
        together = normalize("\n".join(plain)).split(" ")
        if len(together) != len(plain):
            return [normalize(w) for w in words]
        rest = iter(together)
        return [alone[w] if w in alone else next(rest) for w in words] if alone else together

    def _pieces_of(self, words: list[str]) -> list[list[str]]:
        if self._whole.normalizer:
            words = self._normalized(words)
        cut: list[list[str]] = [[]]
        for piece in self._cut("\n".join(words)):
            if piece == "\n":
                cut.append([])
            else:
                cut[-1].append(piece)
        return cut

    def _code(self, words: list[str]) -> list[bytes]:
        if self._cut is None or any(s in w for w in words for s in self._special):
            found = self._whole.encode_batch_fast(words, add_special_tokens=False)
            return [np.array(f.ids, np.int32).tobytes() for f in found]
        cut = self._pieces_of(words)
        if len(self._pieces) > KNOWN_PIECES:
            self._pieces = {}
        new = list({p for pieces in cut for p in pieces if p not in self._pieces})
        # One call for many pieces: a result object for each would cost more than its encoding.
        groups = [new[k : k + PIECES_AT_ONCE] for k in range(0, len(new), PIECES_AT_ONCE)]
        found = self._tokenizer.encode_batch(groups, is_pretokenized=True, add_special_tokens=False)
        for group, codes in zip(groups, found):
            data = np.array(codes.ids, np.int32).tobytes()
            ends = np.searchsorted(np.array(codes.word_ids), np.arange(len(group)), "right") * 4
            start = 0
            for piece, end in zip(group, ends.tolist()):
                self._pieces[piece] = data[start:end]
                start = end
        return [b"".join([self._pieces[p] for p in pieces]) for pieces in cut]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each word stands among the known ones, which first learn the missing ones."""
        if len(self._known) + len(words) > KNOWN_WORDS:
            self._forget()
        found = pc.index_in(words, value_set=self._known)
        missing = pc.is_null(found)
        new = words.filter(missing)
        places = pc.fill_null(found, 0).to_numpy().copy()
        places[missing.to_numpy(zero_copy_only=False)] = len(self._known) + np.arange(len(new))
        if len(new):
            ids, sizes = [self._ids], []
            for first in range(0, len(new), WORDS_AT_ONCE):
                coded = self._code(new.slice(first, WORDS_AT_ONCE).to_pylist())
                ids.append(np.frombuffer(b"".join(coded), np.int32))
                sizes += [len(c) // 4 for c in coded]
            self._known = pa.concat_arrays([self._known, new])
            self._ids = np.concatenate(ids)
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (no nulls) in one array, and each text's number of ids."""
        words = split_words(texts)
        places = self._places(words.vocabulary)
        starts, lengths = self._ends[places], np.diff(self._ends)[places]
        counts = lengths[words.index]
        ends = np.concatenate([[0], np.cumsum(counts)])
        # Where each id stands: its word's start plus its place in the word.
        at = np.repeat(starts[words.index] - ends[:-1], counts) + np.arange(ends[-1])
        return self._ids[at], np.diff(ends[words.bounds])


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def _encoded(path: str, end_id: int, with_ids: bool):
    """Maps batches of (id, text) to (doc_id, n_tokens) and, if asked, the ids."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(path)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                ids, counts = encoder.encode(texts)
                columns = {
                    "doc_id": batch.column(0).slice(first, len(texts)),
                    "n_tokens": pa.array(counts + 1),
                }
                if with_ids:
                    ends = np.cumsum(counts)
                    offsets = np.concatenate([[0], np.cumsum(counts + 1)]).astype(np.int32)
                    closed = pa.array(np.insert(ids, ends, np.int32(end_id)))
                    columns["tokens"] = pa.ListArray.from_arrays(pa.array(offsets), closed)
                yield pa.RecordBatch.from_pydict(columns)

    return run


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
    order: Sequence[Column] | None = None,
) -> None:
    """Encodes every text and writes the token files to ``folder``, which must be new.

    A null text counts as empty and has only the end id. Documents stand in the
    ``order`` of these columns of ``docs``, by default that of their ids: null
    ids come first; rows that share an id stay, one after the other.
    """
    # By default, the second key splits an id that very many rows share.
    order = order or [F.col(id_column), F.xxhash64(text_column)]
    keys = [f"key_{k}" for k in range(len(order))]
    ids = docs.select(
        F.col(id_column).alias("doc_id"),
        F.col(text_column).alias("text"),
        *(column.alias(key) for column, key in zip(order, keys)),
    )
    kind = ids.schema["doc_id"].dataType.simpleString()
    ordered = ids.orderBy(*(F.col(key).asc_nulls_first() for key in keys)).drop(*keys)
    tokens = ordered.mapInArrow(
        _encoded(tokenizer or default_tokenizer(), end_id, True),
        f"doc_id {kind}, n_tokens long, tokens array<int>",
    )
    tokens.write.options(
        **{
            "parquet.block.size": ROW_GROUP_BYTES,
            "parquet.page.size": PAGE_BYTES,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "true",
        }
    ).parquet(folder)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch.column("tokens")
        ids = tokens.values.to_numpy().astype("<u4", copy=False)
        bounds = tokens.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
        rest = [batch.column(n) for n in ("doc_id", "n_tokens", "file", "row")]
        yield pa.RecordBatch.from_arrays(
            [*rest, pa.array(sums, pa.int64())], ["doc_id", "n_tokens", "file", "row", "ids_crc32"]
        )


def file_number() -> Column:
    """Number of the Parquet file that a row was read from, in the order of the rows written.

    A file name holds the number of its task and, as a task may write several
    files, that of the file within the task.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("long")
    return F.shiftleft(number(r"^part-(\d+)"), 32) + number(r"-c(\d+)[.]")


def read_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the token files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(folder)
    number = file_number()
    # Reads only the counts. One row per file.
    sizes = files.groupBy(number.alias("file")).agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    rows = files.select(
        "doc_id", "n_tokens", "tokens", number.alias("file"), F.col("_metadata.row_index").alias("row")
    )
    kind = files.schema["doc_id"].dataType.simpleString()
    summed = rows.mapInArrow(
        _checksums, f"doc_id {kind}, n_tokens long, file long, row long, ids_crc32 long"
    )
    within = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return summed.join(F.broadcast(offsets), "file").select(
        "doc_id", (F.col("offset") + before).alias("start"), "n_tokens", "ids_crc32"
    )


def length_histogram(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, text_column: str = "text"
) -> DataFrame:
    """One row per distinct encoded length, with sums that answer for any context limit.

    ``n_tokens`` (end id included), ``n_docs`` and ``tokens`` of that length;
    ``docs_up_to`` and ``tokens_up_to`` over this and all shorter documents;
    ``docs_over`` and ``tokens_over`` over the longer ones. A null text counts
    as empty; no documents give no rows.
    """
    # encoding needs the text alone; the id column is a placeholder
    lengths = docs.select(F.lit(0).alias("doc_id"), F.col(text_column)).mapInArrow(
        _encoded(tokenizer or default_tokenizer(), end_id, False), "doc_id int, n_tokens long"
    )
    counted = (
        lengths.groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("tokens", F.col("n_tokens") * F.col("n_docs"))
    )
    summed = running_totals(
        counted, [F.col("n_tokens").desc()], {"n_docs": "docs_over", "tokens": "tokens_over"}
    )
    totals = summed.agg(F.sum("n_docs").alias("all_docs"), F.sum("tokens").alias("all_tokens"))
    return summed.crossJoin(F.broadcast(totals)).select(
        "n_tokens",
        "n_docs",
        "tokens",
        (F.col("all_docs") - F.col("docs_over")).alias("docs_up_to"),
        (F.col("all_tokens") - F.col("tokens_over")).alias("tokens_up_to"),
        "docs_over",
        "tokens_over",
    )


def limit_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """For each context limit: whole documents that fit, and tokens left after truncation."""
    per_limit = [
        histogram.agg(
            F.lit(n).cast("long").alias("context_limit"),
            F.coalesce(F.sum(F.when(F.col("n_tokens") <= n, F.col("n_docs"))), F.lit(0)).alias("docs_within"),
            F.coalesce(F.sum(F.least("n_tokens", F.lit(n)) * F.col("n_docs")), F.lit(0)).alias("tokens_kept"),
        )
        for n in limits
    ]
    union = per_limit[0]
    for one in per_limit[1:]:
        union = union.union(one)
    return union


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The least length that ``share`` of all documents don't exceed."""
    enough = F.col("docs_up_to") >= share * (F.col("docs_up_to") + F.col("docs_over"))
    return histogram.where(enough).agg(F.min("n_tokens").alias("n_tokens"))


def document_token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token files of ``documents`` and describes what they hold."""
    target = new_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), target)
    return read_positions(spark, target)


def document_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` for every context limit."""
    return length_histogram(read_table(spark, folder, "documents"))
