"""Connected components and breadth-first search using iterative joins and aggregations."""

from collections.abc import Iterator
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casework.sources.scratch import ScratchSpace, materialize

# Arrow batches that a task processes at a time: a million edges at the default batch size.
_BATCHES_PER_CONTRACTION = 100

# Contraction is more effective with more edges per task, so small partitions are coalesced.
_MIN_EDGES_PER_TASK = 100_000

# The search repartitions the remaining edges at this iteration and at each later power of two.
_FIRST_REPARTITION_STEP = 8

_EDGE_COLUMNS = ("member", "group")
_UNREACHED = np.iinfo(np.int64).max


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node of the undirected graph ``edges(a, b)``.

    The component label is an arbitrary node of the component. Self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration ranks the nodes by a newly seeded hash and merges every node
    into the lowest-ranked node found to be reachable from it. This removes a constant fraction of
    the nodes, so even a path graph takes O(log n) iterations, and a hub is just a hot join key.
    """
    leader_mappings = []
    with ScratchSpace(edges.sparkSession) as scratch:
        remaining_edges = scratch.table(_normalize_edges(edges))
        while edge_count := remaining_edges.count():
            coalesced_edges = remaining_edges.coalesce(
                ceil(edge_count / _MIN_EDGES_PER_TASK)
            )
            leaders = materialize(
                _find_local_leaders(coalesced_edges, seed=len(leader_mappings))
            )
            leader_mappings.append(leaders)
            contracted = remaining_edges
            for endpoint in ("a", "b"):
                contracted = contracted.join(leaders.toDF(endpoint, "leader"), endpoint)
                contracted = contracted.drop(endpoint).withColumnRenamed(
                    "leader", endpoint
                )
            remaining_edges = scratch.table(
                _normalize_edges(contracted), replacing=remaining_edges
            )

    labels = (
        leader_mappings.pop() if leader_mappings else edges.select("a", "b").limit(0)
    ).toDF("node", "component")
    for leaders in reversed(leader_mappings):
        labels = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = labels.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_local_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``, the lowest-ranked node reachable within any one task."""

    # Nested so it is pickled by value and executors do not need this package installed.
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk)
            )
            nodes, first_idx, endpoints = np.unique(
                np.r_[a, b], return_index=True, return_inverse=True
            )
            rank_order = np.argsort(np.r_[rank_a, rank_b][first_idx])
            nodes = nodes[rank_order]
            endpoints = np.argsort(rank_order)[endpoints].reshape(2, -1)
            # Union-find: link each edge's higher-ranked root to its lower-ranked root and compress
            # paths, until both endpoints of every edge share a root.
            root = np.arange(len(nodes))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
            yield pa.record_batch({"node": nodes, "leader": nodes[root]})

    def hash_rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    return (
        edges.select(
            "a", "b", hash_rank("a").alias("rank_a"), hash_rank("b").alias("rank_b")
        )
        .mapInArrow(contract_partition, "node bigint, leader bigint")
        .groupBy("node")
        .agg(F.min_by("leader", hash_rank("leader")).alias("leader"))
    )


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source BFS from ``sources(member)``, returning ``member``, ``hops``, ``source``.

    Two members of a group in ``memberships(member, group)`` are one hop apart. Ties go to the
    lowest source id, and unreachable members are omitted. The graph is treated as bipartite, with
    two steps per hop (member to group to member), so pairs within a group are never materialized.

    In each iteration, every task propagates the best known labels through its local edges. Edges
    that can no longer improve a label are pruned. If the search runs for many iterations, the
    remaining edges are repartitioned by connected component, so each component that fits in one
    task converges in a single iteration regardless of its depth.
    """
    id_cols = (F.col(endpoint).cast("bigint") for endpoint in _EDGE_COLUMNS)
    edges = memberships.select(*id_cols, F.xxhash64("group").alias("region")).dropna()
    member = F.col("member").cast("bigint")
    initial_label = F.struct(
        F.lit(0).cast("bigint").alias("steps"), member.alias("source")
    )
    labels = (
        sources.distinct()
        .select(F.lit("member"), member, initial_label)
        .toDF("end", "node", "label")
    )

    with ScratchSpace(memberships.sparkSession) as scratch:
        iteration, frontier_depth, active_edges, stored_labels = 0, 0, None, None
        while frontier_depth is not None:
            iteration += 1
            for endpoint in _EDGE_COLUMNS:
                endpoint_labels = labels.filter(F.col("end") == endpoint).select(
                    "node", "label"
                )
                edges = edges.join(
                    endpoint_labels.toDF(endpoint, f"{endpoint}_label"),
                    endpoint,
                    "left",
                )
                # Labels closer than every newly updated label are final and already propagated.
                edges = edges.filter(
                    F.coalesce(f"{endpoint}_label.steps", F.lit(frontier_depth))
                    >= frontier_depth
                )
            if iteration >= _FIRST_REPARTITION_STEP and iteration.bit_count() == 1:
                edges = _assign_component_regions(edges)
            active_edges = scratch.table(
                edges.hint("rebalance", "region"), replacing=active_edges
            )
            candidates = _relaxed(active_edges).unionByName(
                labels.withColumn("new", F.lit(False))
            )
            best = candidates.groupBy("end", "node").agg(
                F.min(F.struct("label", "new")).alias("best")
            )
            stored_labels = scratch.table(
                best.select("end", "node", "best.*"), replacing=stored_labels
            )
            frontier_depth = (
                stored_labels.filter("new").agg(F.min("label.steps")).first()[0]
            )
            edges, labels = active_edges.select(
                *_EDGE_COLUMNS, "region"
            ), stored_labels.drop("new")

        hops = (F.col("label.steps") / 2).cast("int")
        reached = labels.filter(F.col("end") == "member").select(
            "node", hops, "label.source"
        )
        return materialize(reached.toDF("member", "hops", "source"))


def _assign_component_regions(edges: DataFrame) -> DataFrame:
    """Set ``region`` to each edge's connected component. Hash collisions only merge regions."""
    a, b = (F.xxhash64(F.lit(endpoint), endpoint) for endpoint in _EDGE_COLUMNS)
    regions = connected_components(edges.select(a.alias("a"), b.alias("b")))
    return (
        edges.drop("region")
        .join(regions.toDF("a", "region"), a == F.col("a"))
        .drop("a")
    )


def _relaxed(edges: DataFrame) -> DataFrame:
    """Relax each task's labelled ``edges`` until convergence and return the improved labels."""

    # Nested so it is pickled by value and executors do not need this package installed.
    def relax_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            columns = [column.to_numpy() for column in pa.Table.from_batches(chunk)]
            ids, steps, source_ids = map(
                np.concatenate, zip(columns[:3], columns[3:], strict=True)
            )
            # In these arrays, index i is the member of edge i and index i + num_edges is its group.
            num_edges = len(ids) // 2
            encoded_ids = 2 * np.unique(ids, return_inverse=True)[1] + (
                np.arange(len(ids)) >= num_edges
            )
            _, first_idx, nodes = np.unique(
                encoded_ids, return_index=True, return_inverse=True
            )
            neighbours = np.roll(nodes, num_edges)[np.argsort(nodes)]
            degrees = np.bincount(nodes)
            end_offsets = np.cumsum(degrees)

            # Encode each label as a single integer that sorts by steps, then by source.
            sources, ranks = np.unique(source_ids, return_inverse=True)
            initial_labels = np.where(
                steps < 0, _UNREACHED, steps * len(sources) + ranks
            )[first_idx]
            labels = initial_labels.copy()
            frontier = np.flatnonzero(initial_labels < _UNREACHED)
            while len(frontier):
                counts = degrees[frontier]
                indices = np.repeat(
                    end_offsets[frontier] - np.cumsum(counts), counts
                ) + np.arange(counts.sum())
                targets = neighbours[indices]
                candidates = np.repeat(labels[frontier], counts) + len(sources)
                frontier = np.unique(targets[candidates < labels[targets]])
                np.minimum.at(labels, targets, candidates)

            improved = labels < initial_labels
            steps, ranks = np.divmod(labels[improved], len(sources))
            arrays = [
                first_idx[improved] >= num_edges,
                ids[first_idx[improved]],
                steps,
                sources[ranks],
            ]
            yield pa.record_batch(arrays, names=["is_group", "node", "steps", "source"])

    suffixes = ("", "_label.steps", "_label.source")
    flat = edges.select(
        *(
            F.coalesce(endpoint + suffix, F.lit(-1))
            for endpoint in _EDGE_COLUMNS
            for suffix in suffixes
        )
    )
    flat = flat.toDF(
        *(
            f"{endpoint}_{name}"
            for endpoint in _EDGE_COLUMNS
            for name in ("id", "steps", "source")
        )
    )
    return flat.mapInArrow(
        relax_partition, "is_group boolean, node long, steps long, source long"
    ).select(
        F.when(F.col("is_group"), "group").otherwise("member").alias("end"),
        "node",
        F.struct("steps", "source").alias("label"),
        F.lit(True).alias("new"),
    )
