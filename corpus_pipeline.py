"""Turns raw documents into tokens to train on.

Documents that break a quality rule go, one of each group of near duplicates
stays, documents with benchmark passages go, the sources are mixed to their
target weights, and the result is written as token files. Each stage reads what
the one before it has written, so a run that fails repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.corpus import read_table
from starlens.llm.decontamination import drop_contaminated
from starlens.llm.mixing import mixed_documents
from starlens.llm.quality import drop_low_quality
from starlens.llm.simhash import drop_near_duplicates
from starlens.llm.tokens import file_number, read_positions, write_tokens
from starlens.storage import new_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often and in the order in which training reads them."""
    return mixed_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place, length and checksum of each document in the token files written.

    ``docs`` are read from Parquet files, whose order the token files keep.
    """
    target = new_folder(spark, "training-tokens")
    write_tokens(docs, target, order=[file_number(), F.col("_metadata.row_index")])
    return read_positions(spark, target)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("source mix", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    *first, (_, last) = STAGES
    for name, stage in first:
        written = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return last(spark, docs, folder)
