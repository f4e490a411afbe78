"""Build connected components from hash buckets without materializing every pair in a bucket.

A bucket's comparisons form a grid of query members (``asks``) by candidate members (``answers``). The grid is split
into tiles of bounded load, which Spark distributes across tasks. Each task compares a tile as a matrix and emits a
spanning forest of its edges, so output size is linear rather than quadratic in the number of members.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tasks import Columns, map_partitions
from tillroll.operators.components import connected_components
from tillroll.operators.joins import join_lookup

EDGES_PER_TASK = 1_000_000


def deal_tiles(
    members: DataFrame, keys: Sequence[str], member: str, capacity: int
) -> DataFrame:
    """Replicate each member to every ``tile`` of its bucket where it is a query (``asks``) or candidate (``answers``).

    The input has the bucket keys, the member id, its ``load`` and those two flags. Each query-candidate pair
    appears in exactly one tile, and the load on each side of a tile is limited to roughly ``capacity``.
    Buckets with no pairs to compare are dropped.
    """
    grids = members.groupBy(*keys).agg(
        F.count("*").alias("n_members"),
        F.expr(f"ceil(sum(IF(asks, load, 0)) / {capacity}) AS height"),
        F.expr(f"ceil(sum(IF(answers, load, 0)) / {capacity}) AS width"),
    )
    assigned = join_lookup(
        members,
        grids.filter("n_members > 1 AND height > 0 AND width > 0"),
        keys,
        "inner",
    )
    assigned = assigned.withColumns(
        {
            "own_row": F.pmod(F.xxhash64(member), "height"),
            "own_column": F.pmod(F.xxhash64(member), "width"),
        }
    )
    tiles = F.expr("""array_union(
        IF(asks, sequence(own_row * width, own_row * width + width - 1), array()),
        IF(answers, sequence(own_column, height * width - 1, width), array()))""")
    return assigned.withColumn("tile", F.explode(tiles)).select(
        *keys,
        "tile",
        member,
        F.expr("asks AND tile DIV width = own_row AS asks"),
        F.expr("answers AND tile % width = own_column AS answers"),
    )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to one edge from each non-root node to its root, the smallest node in its component."""
    nodes = np.unique(np.concatenate([left, right]))
    left = np.searchsorted(nodes, left)
    right = np.searchsorted(nodes, right)
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    non_root = roots != np.arange(len(nodes))
    return nodes[non_root], nodes[roots[non_root]]


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component. ``edges`` is read twice.

    Each task first contracts its partition to star edges, so the subsequent joins need only a few iterations.
    """
    coalesced = edges.select("node", "root").coalesce(
        edges.count() // EDGES_PER_TASK + 1
    )
    return connected_components(
        map_partitions(coalesced, _contract_partition, "node long, root long"),
        "node",
        "root",
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_PER_TASK:
            yield _batches_to_star_edges(buffer)
            buffer = []
    if buffer:
        yield _batches_to_star_edges(buffer)


def _batches_to_star_edges(batches: list[pa.RecordBatch]) -> Columns:
    return to_star_edges(
        *(column.to_numpy() for column in pa.concat_batches(batches).columns)
    )
