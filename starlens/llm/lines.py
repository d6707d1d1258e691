"""Repeated lines across documents: the earliest occurrence stays, later ones go."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.corpus import free_name, read_table
from starlens.storage import new_folder


def _units(docs: DataFrame, id_column: str, text_column: str, row_column: str) -> DataFrame:
    """One row per line that is not blank: its ``digest`` and ``place``, by which lines are earlier.

    Lines compare in lower case and with runs of white space as one space. Two
    64-bit hashes make a digest.
    """
    lines = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_key"),
        F.col(row_column).alias("row"),
        F.posexplode(F.split(text_column, "\n", -1)).alias("line", "unit"),
    )
    plain = lines.withColumn("unit", F.btrim(F.regexp_replace(F.lower("unit"), r"\s+", " ")))
    return plain.where(F.col("unit") != "").select(
        F.struct(F.xxhash64("unit").alias("a"), F.xxhash64(F.lit(1), "unit").alias("b")).alias("digest"),
        F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "line", "row").alias("place"),
    )


def repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", row_column: str = "row"
) -> DataFrame:
    """Lines that an earlier one equals: ``row`` and ``lines``, their numbers.

    Earlier means a smaller id (nulls last), then text, then line number, then
    row. ``row_column`` numbers the rows and must not change between reads.
    """
    units = _units(docs, id_column, text_column, row_column)
    firsts = (
        units.groupBy("digest")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("digest", "first")
    )
    later = units.join(firsts, "digest").where(F.col("place") != F.col("first"))
    return later.groupBy("place.row").agg(F.collect_list("place.line").alias("lines"))


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _cut(text: str, gone: list[int]) -> tuple[str, int, list[dict[str, int]]]:
    """``text`` without the lines numbered ``gone``, its number of lines, and where those stood."""
    lines = text.split("\n")
    starts = [0, *accumulate(len(line) + 1 for line in lines)]
    spans = [{"start": starts[i], "end": starts[i] + len(lines[i])} for i in sorted(gone)]
    for i in gone:
        lines[i] = None
    return "\n".join(line for line in lines if line is not None), len(starts) - 1, spans


def _without_lines(text_column: str, gone_column: str):
    """Cuts the lines listed in ``gone_column`` from the texts, in time proportional to their length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, gone = batch.column(text_column), batch.column(gone_column)
            kept, n_lines, spans = [], [], []
            for text, lines in zip(texts, gone):
                text, lines = text.as_py(), lines.as_py()
                cut = (text, 0, []) if text is None else _cut(text, lines or [])
                for column, value in zip((kept, n_lines, spans), cut):
                    column.append(value)
            columns = {n: batch.column(n) for n in batch.schema.names if n != gone_column}
            columns[text_column] = pa.array(kept, texts.type)
            columns |= {
                "n_lines": pa.array(n_lines, pa.int64()),
                "n_removed": pa.array(map(len, spans), pa.int64()),
                "removed": pa.array(spans, _SPANS),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def drop_repeated_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with later copies of lines cut from the text, and what was cut.

    Added columns: ``n_lines``, ``n_removed`` and ``removed``, an array of
    (start, end) in characters of the original text, line ends not included.
    They replace columns of ``docs`` with these names. A null text stays null and
    has no lines. Of rows that repeat both id and text one keeps its lines. The
    time grows with the length of a text, however many lines it has or loses.
    """
    spark = docs.sparkSession
    added = ("n_lines", "n_removed", "removed")
    docs = docs.select(*[c for c in docs.columns if c.lower() not in added])
    row, gone = free_name(docs, "row_number"), free_name(docs, "gone_lines")
    # Written once, as row numbers may differ each time that docs are computed.
    folder = new_folder(spark, "numbered-documents")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    repeated = repeated_lines(numbered, id_column, text_column, row).withColumnsRenamed({"row": row, "lines": gone})
    joined = numbered.join(repeated, row, "left").drop(row)
    out = docs.withColumns({n: F.lit(0).cast("long") for n in added[:2]}).withColumn(
        "removed", F.array().cast("array<struct<start: int, end: int>>")
    )
    return joined.mapInArrow(_without_lines(text_column, gone), out.schema)


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` without later copies of lines, and the spans cut from each."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "removed", "text")
