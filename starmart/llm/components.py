"""Label each group of near duplicates with a representative member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.operators.skew import skew_join
from starmart.scratch import ScratchDirectory


def propagate_min_label(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return (node, first) for each endpoint of ``edges`` (a, b), using its connected component's minimum ``first``."""
    components = scratch.store(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    min_labels = scratch.store(
        components.groupBy("component").agg(F.min("first").alias("first"))
    )
    return skew_join(components.drop("first"), min_labels, ["component"]).drop(
        "component"
    )
