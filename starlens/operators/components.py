"""Groups of rows that chains of links hold together, on any number of machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.storage import checkpointed


def _relinked(links: DataFrame, to_larger: bool) -> DataFrame:
    """Links the neighbours of every node to the least node among them and itself.

    With ``to_larger`` only neighbours above the node move, else those below it.
    """
    seen = links.union(links.select("low", "high")) if to_larger else links
    seen = seen.toDF("node", "near")
    least = seen.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    # A node with very many links meets one row of ``least``: adaptive execution
    # splits such a join, which no list of neighbours would allow.
    moved = seen.join(least, "node")
    if to_larger:
        moved = moved.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select("node", "least")
        )
    return moved.where("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every node of ``links`` (columns ``a`` and ``b``) to the least node it is linked to.

    Returns ``node`` and ``root``. Two steps alternate until nothing changes:
    hang the larger neighbours of each node on its least one, then the smaller
    ones. Paths shorten by a factor each time, so long chains need few rounds,
    and no step lists the pairs within a component. A NULL node is left out; a
    node linked to itself alone is its own root.
    """
    links = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    stars = checkpointed(
        links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        stars = checkpointed(_relinked(_relinked(stars, to_larger=True), to_larger=False))
        # The sum of all roots only ever falls, and stays once every node hangs on its root.
        state = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
        ).first()
        if state == before:
            break
        before = state
    return nodes.join(stars, F.col("node") == F.col("high"), "left").select(
        "node", F.coalesce("low", "node").alias("root")
    )
