"""Pointer jumping and connected components, in a number of passes logarithmic in path length."""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.metrics import union_all
from tidyreel.session import configure_worker_pythonpath
from tidyreel.sources.scratch import materialize, stores_only_result

# Each pass advances every pointer by this many jumps, quadrupling the distance it covers.
_JUMPS_PER_PASS = 3

# A task holds at most this many Arrow batches of edges in memory at once.
_BATCHES_PER_CHUNK = 200


@stores_only_result
def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` pointers, one per node, to their root: an id with no pointer.

    Returns ``(node, root, hops)``. ``root`` and ``hops`` are null for nodes that reach a cycle.
    """
    pending = materialize(
        pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    resolved: list[DataFrame] = []
    while True:
        jump_table = union_all([pending, *resolved]).toDF(
            "target", "next", "more_hops", "next_ended"
        )
        for _ in range(_JUMPS_PER_PASS):
            pending = pending.join(jump_table, "target", "left").selectExpr(
                "node",
                "coalesce(next, target) AS target",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        materialized = materialize(pending)
        resolved.append(materialized.filter("ended"))
        pending = materialized.filter("NOT ended")
        # Every pass resolves at least one acyclic path, so no progress means only cycles remain.
        if pending.isEmpty() or resolved[-1].isEmpty():
            return union_all([*resolved, pending]).selectExpr(
                "node",
                "if(ended, target, null) AS root",
                "if(ended, hops, null) AS hops",
            )


@stores_only_result
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list; a component's root is its minimum id.

    The roots themselves get no row. Each pass points every node to its lowest neighbour and
    contracts each resulting tree to its root, which at least halves a component every two passes.
    """
    remaining = materialize(_contract_to_stars(edges))
    labels = remaining.toDF("node", "root").limit(0)
    while not remaining.isEmpty():
        roots = follow_pointers(
            remaining.groupBy("node").agg(F.min("target").alias("target"))
        )
        labels = _relabel(labels, "root", roots).unionByName(roots.drop("hops"))
        contracted_edges = _relabel(_relabel(remaining, "node", roots), "target", roots)
        remaining = materialize(_contract_to_stars(contracted_edges))
    return labels


def assign_connected_components(
    df: DataFrame, id_col: str, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Label each row with the minimum id of its component, linking on equal values in ``columns``.

    Nulls never match. Each shared value is represented by its row with the lowest id, so only rows
    that bridge two shared values produce an edge. For each column, ``first_with_<column>`` flags
    the first occurrence of each value. ``df`` is read several times.
    """
    value_keys = ["_column", "_value"]
    unpivoted = df.unpivot(id_col, list(columns), *value_keys).filter(
        "_value IS NOT NULL"
    )
    value_stats = unpivoted.groupBy(*value_keys).agg(
        F.min(id_col).alias("_first"), F.count("*").alias("_rows")
    )
    first_ids = [
        F.min(F.when(F.col("_column") == column, F.col("_first"))) for column in columns
    ]
    linked = materialize(
        join_aggregates(unpivoted, value_stats.filter("_rows > 1"), value_keys)
        .groupBy(id_col)
        .agg(F.min("_first").alias(output_col), F.array(first_ids).alias("_firsts"))
    )
    components = connected_components(linked.select(output_col, F.explode("_firsts")))

    new_cols = {output_col: F.coalesce(output_col, id_col)}
    for index, column in enumerate(columns):
        is_first = F.coalesce(F.get("_firsts", index), id_col) == F.col(id_col)
        new_cols[f"first_with_{column}"] = F.isnotnull(column) & is_first
    joined = df.join(_relabel(linked, output_col, components), id_col, "left")
    return joined.withColumns(new_cols).select(*df.columns, *new_cols)


def find_component_roots(endpoints: np.ndarray, node_count: int) -> np.ndarray:
    """Return each node's lowest connected id, given 2 x N edge endpoints below ``node_count``."""
    roots = np.arange(node_count)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return roots


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Return ``(node, target)`` edges from each node to the lowest connected id its task finds.

    This preserves connectivity and never increases the edge count. Paths within a task are
    collapsed without extra passes.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            ids, indices = np.unique(
                pa.Table.from_batches(chunk).columns, return_inverse=True
            )
            roots = find_component_roots(indices.reshape(2, -1), len(ids))
            is_leaf = ids != ids[roots]
            yield pa.record_batch(
                [ids[is_leaf], ids[roots][is_leaf]], ["node", "target"]
            )

    configure_worker_pythonpath(edges.sparkSession)
    pairs = edges.toDF("a", "b").filter("a != b")
    directed_edges = pairs.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS target"
    ).distinct()
    return directed_edges.mapInArrow(
        contract_partition, directed_edges.schema.toNullable()
    )


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.selectExpr(f"node AS {column}", "root AS _root")
    joined = df.join(root_lookup, column, "left")
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)
