"""Connected components by iterative randomised contraction.

Each iteration assigns new random ranks and merges every node into the lowest-ranked node among
itself and its neighbours. On average this removes a constant fraction of the nodes for any graph
topology, so the number of iterations is logarithmic and each is smaller than the last (Bögeholz,
Brand and Todor, "In-database connected component analysis", 2020). Once so few edges remain that
overhead would dominate another iteration, they are resolved with union-find in a single task.

Neighbours are only ever aggregated, and joins are broadcast or salted, so a high-degree node such
as a gateway doesn't cause task skew.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triage_prep.functions.columns import explode_rows
from triage_prep.functions.hashing import random_long
from triage_prep.operators.joins import join_lookup, materialize_with_size
from triage_prep.workspace import (
    Store,
    checkpoint,
    scratch_tables,
    store_with_aggregates,
)

# Contraction stops once at most this many edges remain.
MAX_REMAINING_EDGES = 50_000


class _Merges(NamedTuple):
    """One iteration's materialised mapping from each ``node`` to the ``target`` it merged into."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, rows: DataFrame, store: Store) -> "_Merges":
        return cls(*materialize_with_size(rows.select("node", "target"), store))

    def apply(self, rows: DataFrame, node_col: str) -> DataFrame:
        """Map ``node_col`` to merge targets, leaving nodes of completed components unchanged."""
        lookup = self.rows.toDF(node_col, "merged")
        joined = join_lookup(rows, lookup, [node_col], "left", self.size_bytes)
        return joined.withColumn(node_col, F.coalesce("merged", node_col)).drop(
            "merged"
        )


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked ``node``, its ``component`` (smallest member) and the component ``size``."""
    with scratch_tables(links.sparkSession) as store:
        edges = store(
            _to_undirected_edges(links.select(src_col, dst_col).toDF("a", "b").dropna())
        )
        merge_history: list[_Merges] = []
        while True:
            merges = _Merges.of(_choose_merges(edges, seed=len(merge_history)), store)
            merge_history.append(merges)
            contracted = _to_undirected_edges(
                merges.apply(merges.apply(edges, "a"), "b").where("a != b")
            )
            edges, (num_edges,) = store_with_aggregates(
                contracted, F.count("*"), store=store
            )
            if num_edges <= MAX_REMAINING_EDGES:
                break

        root_edges = edges.coalesce(1).mapInPandas(_union_find, edges.schema)
        roots = _Merges.of(root_edges.toDF("node", "target"), store)
        # Propagate roots in reverse order, so each join is bounded by the size of its own iteration.
        for merges in reversed(merge_history):
            roots = _Merges.of(roots.apply(merges.rows, "target"), store)

        components = roots.rows.groupBy("target").agg(
            F.min("node").alias("component"), F.count("*").alias("size")
        )
        return checkpoint(
            join_lookup(roots.rows, components, ["target"]).drop("target")
        )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(endpoint: str) -> Column:
        return F.struct(
            random_long("contract", seed, endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b"))
    candidates = edges.select(
        explode_rows(
            {"node": F.col(endpoint), "offer": min_endpoint} for endpoint in ("a", "b")
        )
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("target"))


def _union_find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on the edges and emit one edge from each node to its component's root."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edges in batches:
        for a, b in zip(edges["a"], edges["b"]):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pd.DataFrame(
            {"a": list(parent), "b": [find_root(node) for node in parent]}
        )
