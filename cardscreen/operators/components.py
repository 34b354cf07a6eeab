"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each node picks the lowest-ranked node in its neighbourhood as its representative, and each resulting group is
contracted into one node of a smaller graph. With new pseudo-random ranks at each level, the number of levels is
logarithmic in the graph's size, regardless of its diameter. Every step is a join or a pre-aggregated minimum, so
high-degree nodes are not a bottleneck. Contraction stops once the edges fit in a single task's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from cardscreen.operators.joins import lookup_join
from cardscreen.operators.skew import rows_per_block
from cardscreen.store.scratch import materialize, materialize_with_metrics

_BLOCKS_IN_MEMORY = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given edges between the integer node ids ``a`` and ``b``.

    A component's id is the id of one of its nodes. Nodes that have only self-loops are excluded.
    """
    max_edges = _BLOCKS_IN_MEMORY * rows_per_block(edges.sparkSession)
    level_mappings: list[DataFrame] = []
    for level in count():
        canonical_edges = edges.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), edges=F.count("*")
        )
        if metrics["edges"] <= max_edges:
            break
        edges = materialize(
            _contract_to_stars(edges, level, max_edges).filter("a != b")
        )
        level_mappings.append(_find_representatives(edges, level))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", level_mappings[-1]), "b", level_mappings[-1]
        )

    components = materialize(
        _contract_to_stars(edges.coalesce(1), level, max_edges).toDF(
            "node", "component"
        )
    )
    for representatives in reversed(level_mappings):
        components = materialize(
            _relabel_nodes(representatives, "component", components)
        )
    return components


def _rank(node: str, level: int) -> Column:
    return xxhash64(lit(level), node)


def _find_representatives(edges: DataFrame, level: int) -> DataFrame:
    symmetric_edges = edges.union(edges.select("b", "a"))
    min_neighbours = symmetric_edges.groupBy("a").agg(
        min_by("b", _rank("b", level)).alias("b")
    )
    representative = when(_rank("b", level) < _rank("a", level), col("b")).otherwise(
        col("a")
    )
    return min_neighbours.select(
        col("a").alias("node"), representative.alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labels = mapping.select(col("node").alias(column), col("component").alias("_name"))
    return (
        lookup_join(df, labels, column)
        .withColumn(column, coalesce("_name", column))
        .drop("_name")
    )


def _contract_to_stars(edges: DataFrame, level: int, max_edges: int) -> DataFrame:
    """Shorten paths while preserving connectivity, like a map-side combiner.

    Each task buffers about ``max_edges`` edges at a time, and links every node to the lowest-ranked node
    reachable through those edges, which may be the node itself.
    """

    def build_star_edges(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer)
        ranks = np.r_[table["rank_a"].to_numpy(), table["rank_b"].to_numpy()]
        _, first_idx, node_idx = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = np.r_[table["a"].to_numpy(), table["b"].to_numpy()][first_idx]
        root = np.arange(len(nodes))
        pairs = node_idx.reshape(2, -1)
        while (root[pairs[0]] != root[pairs[1]]).any():
            np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
            while (root[root] != root).any():
                root = root[root]
        return pa.record_batch({"a": nodes, "b": nodes[root]})

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_edges:
                yield build_star_edges(buffer)
                buffer = []
        if buffer:
            yield build_star_edges(buffer)

    # The hash of a single 64-bit integer is bijective, so equal ranks imply equal nodes.
    ranked_edges = edges.withColumns(
        {"rank_a": _rank("a", level), "rank_b": _rank("b", level)}
    )
    return ranked_edges.mapInArrow(contract_partition, "a BIGINT, b BIGINT")
