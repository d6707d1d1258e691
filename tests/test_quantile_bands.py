"""The distributed NTILE equals a brute-force NTILE over the sorted rows."""

import random

import pytest

from starlens.operators.ranking import quantile_bands


def ntile(values, n):
    """Brute force: bands of the rows sorted by (value, key), NULL values first."""
    order = sorted(values, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[0]))
    total = len(order)
    size, extra = divmod(total, n)
    out, start = {}, 0
    for band in range(1, n + 1):
        width = size + (1 if band <= extra else 0)
        for key, _ in order[start:start + width]:
            out[key] = band
        start += width
    return out


@pytest.fixture()
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in (
        "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("rows, n", [(0, 10), (3, 10), (10, 10), (257, 10), (1000, 7), (999, 4)])
def test_bands_match_brute_force(many_partitions, rows, n):
    spark = many_partitions
    rng = random.Random(rows * 31 + n)
    # Few distinct values, so many ties, plus some NULL values.
    data = [(k, None if rng.random() < 0.05 else rng.randint(-3, 20)) for k in range(rows)]
    df = spark.createDataFrame(data, "key bigint, value bigint").repartition(5)
    banded = quantile_bands(df, "value", n, "band", ["key"])
    got = {r["key"]: r["band"] for r in banded.collect()}
    assert got == ntile(data, n)
    assert set(banded.columns) == {"key", "value", "band"}
