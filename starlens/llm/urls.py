"""URL filters: the longest rule whose host and path a URL falls under decides.

A rule names a host and a path prefix and holds for all subdomains too. Written
with its labels reversed (``org.example.``) and followed by the path, every rule
becomes one interval of sorted keys: all keys it is a prefix of. Each URL has a
key for its host and for each parent domain. Rules and URLs are sorted together
into ranges, and one pass over a range keeps the rules around the current key on
a stack, longest on top.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.corpus import read_table
from starlens.storage import shared_root


class UrlRule(NamedTuple):
    """``verdict`` for URLs on ``host`` or below whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


#: The rules applied to crawled pages.
PAGE_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)

#: For URLs that no rule covers.
DEFAULT_VERDICT = "allow"

# Ends the host in a key; it sorts before all other characters.
_END = "\0"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Sort key of reversed ``labels`` and ``path``."""
    return F.concat(F.array_join(labels, "."), F.lit(_END), path)


def _sweep(around: dict[int, list[tuple[str, str, str]]]):
    """Adds to each URL key in a sorted range the longest rule that is a prefix of it.

    ``around`` holds, per range, the rules before it that reach into it.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack = list(around.get(TaskContext.get().partitionId(), []))
        for batch in batches:
            keys, rules, verdicts = (batch.column(n).to_pylist() for n in ("key", "rule", "verdict"))
            for i, key in enumerate(keys):
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if rules[i] is not None:
                    stack.append((key, rules[i], verdicts[i]))
                elif stack:
                    _, rules[i], verdicts[i] = stack[-1]
            columns = {n: batch.column(n) for n in ("is_url", "row", "id", "host", "path")}
            columns |= {"rule": pa.array(rules, pa.string()), "verdict": pa.array(verdicts, pa.string())}
            result = pa.RecordBatch.from_pydict(columns)
            yield result.filter(batch.column("is_url"))

    return run


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = DEFAULT_VERDICT,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row per input row: id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; rules without a host or
    path are ignored, and of rules for the same place ``block`` wins. The
    longest rule is the one with most characters in host and path, then the one
    with the longer host. A URL that is null or has no ``://`` has an empty host
    and path and, like any that no rule covers, the ``default`` verdict.

    URLs may be of any length: keys hold only as many labels and characters as
    the longest rule, since what follows can't change which rules are a prefix.
    """
    spark = pages.sparkSession
    shared_root(spark)
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select(
        F.monotonically_increasing_id().alias("row"), "id", host.alias("host"), path.alias("path")
    )
    reverse = lambda name: F.reverse(F.split(name, r"\.", -1))
    rule_keys = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path")
        .agg(F.max(F.struct((F.col("verdict") == "block").alias("blocks"), "verdict"))["verdict"].alias("verdict"))
        .select(
            _key(reverse("host"), F.col("path")).alias("key"),
            F.lit(False).alias("is_url"),
            F.lit(None).cast("long").alias("row"),
            F.lit(None).cast(urls.schema["id"].dataType).alias("id"),
            "host", "path",
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
    )
    longest, deepest = rule_keys.agg(
        F.coalesce(F.max(F.length("key")), F.lit(1)), F.coalesce(F.max(F.size(reverse("host"))), F.lit(1))
    ).first()
    # A key for the host and one for each parent domain that a rule may name.
    levels = urls.withColumn("labels", F.slice(reverse("host"), 1, deepest + 1)).select(
        "*", F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth")
    )
    url_keys = levels.select(
        F.substring(
            _key(F.slice("labels", F.lit(1), F.col("depth")), F.substring("path", 1, longest)), 1, longest
        ).alias("key"),
        F.lit(True).alias("is_url"),
        "row", "id", "host", "path",
        F.lit(None).cast("string").alias("rule"),
        F.lit(None).cast("string").alias("verdict"),
    )
    # Ranges depend on a sample of the keys, so the sorted rows are kept for both reads.
    placed = url_keys.unionByName(rule_keys).orderBy("key", "is_url", "row").checkpoint()

    # A rule from an earlier range reaches into this one if it is a prefix of its first key.
    firsts = placed.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("first"))
    prefixes = firsts.select(
        "part", F.explode(F.sequence(F.lit(1), F.length("first"))).alias("n"), "first"
    ).select("part", F.expr("substr(first, 1, n)").alias("key"))
    # As many rows as ranges times nested rules: the size does not follow the input.
    around: dict[int, list[tuple[str, str, str]]] = {}
    for r in prefixes.join(rule_keys, "key").select("part", "key", "rule", "verdict").collect():
        around.setdefault(r.part, []).append((r.key, r.rule, r.verdict))
    for nested in around.values():
        nested.sort(key=lambda rule: len(rule[0]))

    kind = urls.schema["id"].dataType.simpleString()
    matched = placed.mapInArrow(
        _sweep(around),
        f"is_url boolean, row long, id {kind}, host string, path string, rule string, verdict string",
    )
    # The matches of a URL's keys: the longest rule wins.
    size = F.coalesce(F.length("rule"), F.lit(-1))
    host_size = F.coalesce(F.length(F.substring_index("rule", "/", 1)), F.lit(-1))
    best = matched.groupBy("row").agg(
        F.first("id").alias(id_column),
        F.first("host").alias("host"),
        F.first("path").alias("path"),
        F.max(F.struct(size.alias("size"), host_size.alias("host_size"), "rule", "verdict")).alias("best"),
    )
    return best.select(
        id_column, "host", "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for the URL of every row of ``pages``."""
    rules = spark.createDataFrame(list(PAGE_RULES), "host string, path string, verdict string")
    return filter_urls(read_table(spark, folder, "pages"), rules)
