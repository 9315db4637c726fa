"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from forecourt.operators.skew import find_hot_keys, lookup_join
from forecourt.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the undirected edges ``(a, b)`` with a ``component``.

    The label is one of the component's nodes. Each iteration maps every node to the one with the
    smallest hash among itself and its neighbours, then drops self-loops. The graph shrinks by a
    constant factor, so a path of n nodes takes about log n iterations, versus n for label
    propagation. No step collects a node's neighbours or a component's members.
    """
    remaining_edges = materialize(_canonicalize_edges(edges))
    mappings = []
    while not remaining_edges.isEmpty():
        mapping = materialize(_choose_targets(remaining_edges, seed=len(mappings)))
        hot_keys = find_hot_keys(
            remaining_edges.select(explode(array("a", "b")).alias("node")), "node"
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(remaining_edges, mapping, "a", hot_keys),
            mapping,
            "b",
            hot_keys,
        )
        remaining_edges = materialize(_canonicalize_edges(relabelled))
        mappings.append(mapping)
    if not mappings:
        return remaining_edges.toDF("node", "component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, labels, "target")
    return labels.select("node", col("target").alias("component"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(lit(seed), column).alias("rank"), col(column).alias("node"))
        for column in ("a", "b")
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("best")
    )
    return candidates.groupBy("node").agg(F.min("best")["node"].alias("target"))


def _relabel_nodes(
    df: DataFrame, mapping: DataFrame, column: str, hot_keys: list | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its mapped target, without shuffling hot-key rows."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_to"))
    joined = lookup_join(df, lookup, column, "left", hot=hot_keys)
    return joined.withColumn(column, coalesce("_to", column)).drop("_to")
