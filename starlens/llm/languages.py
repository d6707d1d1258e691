"""Language of texts, by how briefly each language's statistics can encode them.

For every language, the bytes of its labelled texts are counted after each
context of up to three bytes. These counts make a code by partial matching: a
byte is predicted from the longest context known; if it never followed there,
an escape is coded and the next shorter context asked, leaving out the bytes
already ruled out. The language whose code for a text is shortest is its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.corpus import free_name, read_table
from starlens.llm.words import LOWER, recoded, slices

#: Sequences of four bytes rarer than this share of a language's bytes are left
#: out of its model. It bounds the model at any size of the corpus: a language
#: keeps a million sequences at most.
MIN_SHARE = 1e-6

#: Languages of at least this share of all labelled bytes are learned. It bounds
#: their number and keeps stray labels out.
MIN_LANGUAGE_SHARE = 1e-3

#: What stands before the first byte of a text.
_START = b"\n\n\n"

#: Bytes coded at a time, which bounds a task's memory.
_STEP = 1 << 20

UNDETERMINED = "und"


def _stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased bytes of ``texts`` (no nulls), ``_START`` before each, and the bounds of each text."""
    marked = pc.binary_join_element_wise(_START.decode(), recoded(texts, LOWER), "")
    lengths = pc.binary_length(marked).to_numpy(zero_copy_only=False).astype(np.int64)
    data = marked.buffers()[2]
    return np.frombuffer(data, np.uint8)[: lengths.sum()], np.concatenate([[0], np.cumsum(lengths)])


def _sequences(stream: np.ndarray) -> np.ndarray:
    """At every byte from the fourth on, this byte and the three before it as one number."""
    wide = stream.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each sequence of four bytes."""
    for batch in batches:
        for language in pc.unique(batch.column("lang")):
            texts = batch.filter(pc.equal(batch.column("lang"), language)).column("text")
            for _, part in slices(texts):
                stream, _ = _stream(part)
                found, n = np.unique(_sequences(stream), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.repeat(language, len(found)),
                        "sequence": pa.array(found, pa.int64()),
                        "n": pa.array(n, pa.int64()),
                    }
                )


def byte_statistics(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """Counts of four-byte sequences per language over all labelled texts: (lang, sequence, n)."""
    labelled = docs.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    return (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .mapInArrow(_count, "lang string, sequence long, n long")
        .groupBy("lang", "sequence")
        .agg(F.sum("n").alias("n"))
    )


class Model:
    """Code lengths of bytes after their contexts, one column per language.

    Bytes seen in no language share one symbol, as no context tells them apart.
    ``after_one`` and ``after_two`` lead from the last bytes to the longest
    context that any language knows; ``bits`` holds a row for each context and
    symbol.
    """

    def __init__(self, languages: list[str], statistics: list[tuple[np.ndarray, np.ndarray]]):
        self.languages = languages
        every = np.unique(np.concatenate([s for s, _ in statistics])).astype(np.int64)
        seen = np.unique(np.concatenate([every >> shift & 255 for shift in (0, 8, 16, 24)]))
        self.symbols = np.zeros(256, np.int32)
        self.symbols[seen] = np.arange(1, len(seen) + 1)
        a = self.width = len(seen) + 1
        codes = [self._symbols_of(s.astype(np.int64)) for s, _ in statistics]
        # Contexts are numbers in base ``a``, the last byte in the lowest place.
        known = [np.unique(np.concatenate([c[:, :3] for c in codes])[:, 3 - k :] @ a ** np.arange(k)[::-1]) for k in range(4)]
        first = np.cumsum([0, *map(len, known)])
        self.after_one = np.zeros(a, np.int32)
        self.after_one[known[1]] = first[1] + np.arange(len(known[1]))
        self.after_two = np.repeat(self.after_one[None], a, axis=0)
        self.after_two[known[2] // a, known[2] % a] = first[2] + np.arange(len(known[2]))
        self.after_three = np.repeat(np.arange(first[3], dtype=np.int32)[:, None], a, axis=1)
        shorter = self.after_two[known[3] // a % a, known[3] % a]
        self.after_three[shorter, known[3] // a**2] = first[3] + np.arange(len(known[3]))
        self.bits = np.empty((first[4], a, len(languages)), np.float32)
        for column, (code, (_, n)) in enumerate(zip(codes, statistics)):
            self.bits[:, :, column] = self._code_lengths(known, code, n)

    def _symbols_of(self, sequences: np.ndarray) -> np.ndarray:
        return np.stack([self.symbols[sequences >> shift & 255] for shift in (24, 16, 8, 0)], axis=1).astype(np.int64)

    def _code_lengths(self, known: list[np.ndarray], code: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Bits of every symbol after every context of ``known`` in one language."""
        a = self.width
        counts = []
        for k, contexts in enumerate(known):
            table = np.zeros((len(contexts), a))
            row = np.searchsorted(contexts, code[:, 3 - k : 3] @ a ** np.arange(k)[::-1])
            np.add.at(table, (row, code[:, 3]), n)
            counts.append(table)
        lengths = []
        for k, contexts in enumerate(known):
            chance = np.zeros((len(contexts), a))
            escape = np.ones(len(contexts))
            excluded = np.zeros((len(contexts), a), bool)
            for shorter in range(k, -1, -1):
                # The context without its earliest bytes.
                rows = np.searchsorted(known[shorter], contexts % a**shorter)
                seen = np.where(excluded, 0, counts[shorter][rows])
                total, kinds = seen.sum(axis=1), (seen > 0).sum(axis=1)
                there = total > 0
                share = np.divide(escape, total + kinds, out=np.zeros_like(escape), where=there)
                chance += seen * share[:, None]
                escape = np.where(there, share * kinds, escape)
                excluded |= seen > 0
            left = 256 - excluded.sum(axis=1)
            chance = np.where(excluded, chance, (escape / left)[:, None])
            lengths.append(-np.log2(chance))
        return np.concatenate(lengths)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each of ``texts`` (no nulls)."""
        stream, bounds = _stream(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for first in range(3, len(stream), _STEP):
            last = min(first + _STEP, len(stream))
            s = self.symbols[stream[first - 3 : last]]
            context = self.after_three[self.after_two[s[1:-2], s[2:-1]], s[:-3]]
            bits = self.bits.reshape(-1, len(self.languages))[context * np.int64(self.width) + s[3:]]
            places = np.arange(first, last)
            text = np.searchsorted(bounds, places, "right") - 1
            inside = places - bounds[text] >= len(_START)
            for column in range(len(self.languages)):
                totals[:, column] += np.bincount(text, bits[:, column] * inside, len(texts))
        return totals


def learn_languages(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> Model | None:
    """The languages of all labelled texts of ``docs``; None if there are none.

    Counting covers all texts. What reaches the driver is bounded by
    ``MIN_SHARE`` and ``MIN_LANGUAGE_SHARE``, not by the corpus.
    """
    counts = byte_statistics(docs, lang_column, text_column).persist()
    try:
        per_language = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        everything = F.lit(per_language.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0])
        learned = per_language.where(F.col("total") >= MIN_LANGUAGE_SHARE * everything)
        kept = counts.join(learned, "lang").where(F.col("n") >= MIN_SHARE * F.col("total"))
        table = kept.select("lang", "sequence", "n").toArrow()
    finally:
        counts.unpersist()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    if not languages:
        return None
    parts = [table.filter(pc.equal(table["lang"], language)) for language in languages]
    return Model(languages, [(p["sequence"].to_numpy(), p["n"].to_numpy()) for p in parts])


def _predict(model, name: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = pa.array(known.languages)
        for batch in batches:
            for first, texts in slices(batch.column(name)):
                bits = known.code_lengths(texts)
                best = bits.argmin(axis=1)
                ahead = bits - bits.min(axis=1, keepdims=True)
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(n) for n in rows.schema.names if n != name],
                     names.take(pa.array(best)), pa.array(1 / np.exp2(-ahead).sum(axis=1))],
                    names=[*[n for n in rows.schema.names if n != name], "lang_pred", "score"],
                )

    return run


def predict_languages(docs: DataFrame, model: Model | None, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with ``lang_pred`` and ``score``.

    ``score`` is the probability of the language given the text, if all learned
    languages are equally likely beforehand. A text that is null or has no
    letter, and any text if nothing was learned, is ``und`` with score 0. Columns
    of ``docs`` called like the results are replaced.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", text_column.lower())]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    letter = free_name(docs, "has_letter")
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*kept, has_letter.alias(letter), F.col(text_column))
    out = rows.drop(text_column).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    found = rows.mapInArrow(_predict(spark.sparkContext.broadcast(model), text_column), out)
    return found.select(
        *kept,
        F.when(F.col(letter), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col(letter), F.col("score")).otherwise(0.0).alias("score"),
    )


def _held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every row of ``documents``, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~_held_out("doc_id")))
    return predict_languages(docs.select("doc_id", _held_out("doc_id").alias("held_out"), "text"), model)
