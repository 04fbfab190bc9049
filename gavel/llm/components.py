"""Connected components by iterative graph contraction, for components of any size."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.operators.joins import lookup_join
from gavel.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each `node` in the edges `(a, b)` with its `component`, a representative node id.

    Each iteration relabels every node with the lowest-ranked of itself and its neighbors. Ranks are
    rehashed each time, so even a long chain shrinks by a constant factor per iteration (Łącki,
    Mirrokni and Włodarczyk, 2018). Each iteration is materialized in `scratch`, and the returned
    DataFrame reads from it.
    """
    mappings = []
    edges = scratch.keep(_deduplicate_edges(edges))
    for iteration in itertools.count():
        if mappings and edges.isEmpty():
            break
        ranks = {
            endpoint: F.struct(F.xxhash64(endpoint, F.lit(iteration)), endpoint)
            for endpoint in "ab"
        }
        min_rank = F.least(
            *(rank.cast("struct<rank: long, node: long>") for rank in ranks.values())
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_rank.alias("lower")
        )
        mapping_df = scratch.keep(
            endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component"))
        )
        mappings.append(mapping_df)
        edges = scratch.keep(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping_df), "b", mapping_df)
            )
        )
    components = mappings.pop()
    for mapping_df in reversed(mappings):
        components = scratch.keep(_relabel_nodes(mapping_df, "component", components))
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return normalized_edges.filter("a < b").distinct()


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace node ids in `column` with their component ids, leaving unmatched nodes unchanged."""
    joined_df = lookup_join(df, components.toDF(column, "_new"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
