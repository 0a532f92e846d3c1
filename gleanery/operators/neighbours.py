"""Exact k-nearest-neighbour self-join for low-dimensional data.

A k-d tree built on a bounded sample partitions the space into blocks of roughly equal size. Each
row first searches its own block, which gives an upper bound on the distance to its neighbours.
Only rows whose search radius crosses a block boundary are then sent to other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from gleanery.operators.joins import attach_totals
from gleanery.operators.kd_tree import LEAF_POINTS, KdTree
from gleanery.operators.ranking import top_k
from gleanery.shipping import ship_library
from gleanery.storage.scratch import save_table

# Caps the sample that is collected and broadcast. Above this limit, blocks get larger instead.
_MAX_BLOCKS = 16_384


def nearest_neighbours(
    df: DataFrame,
    key: str,
    group: str,
    axes: Sequence[Column],
    k: int,
    block_rows: int = 100_000,
) -> DataFrame:
    """Find each ``key``'s ``k`` nearest rows in a different ``group``, by Euclidean distance.

    The result has ``key``, a 1-based ``rank``, the ``neighbour`` key and its ``distance``. Ties are
    broken by the smaller key. Keys must be unique and ``axes`` finite. Each task holds about
    ``block_rows`` rows per side, even if a third of all rows share a point or a group.
    ``block_rows`` does not affect the result.
    """
    ship_library(df.sparkSession)
    point = F.array(*axes).cast("array<double>")
    projected = df.select(key, F.xxhash64(group), point).toDF("id", "group", "point")
    points = save_table(projected, "neighbours")
    # Among rows with identical coordinates, a query needs at most k per group and 2k in total.
    capped = top_k(points, ["id"], k, ["point", "group"]).drop("rank")
    pruned = save_table(
        top_k(capped, ["id"], 2 * k, ["point"]).drop("rank"), "neighbours"
    )

    tree = _broadcast_partition_tree(pruned, len(axes), block_rows)
    candidates = save_table(_assign_blocks(pruned, tree), "neighbours")
    search = partial(_search, candidates=candidates, k=k, block_rows=block_rows)
    local = save_table(search(_assign_blocks(points, tree)), "neighbours")
    probes = local.mapInArrow(
        partial(_find_candidate_blocks, outline=tree, k=k), candidates.schema
    )
    group_bounds = candidates.groupBy("block").agg(F.min("group"), F.max("group"))
    with_bounds = attach_totals(
        probes, group_bounds.toDF("block", "low", "high"), ["block"]
    )
    remote = search(
        with_bounds.filter("low != group OR high != group").select(*candidates.columns)
    )

    matches = F.flatten(F.collect_list(F.arrays_zip("distance", "neighbour")))
    best = (
        local.union(remote)
        .groupBy("id")
        .agg(F.slice(F.sort_array(matches), 1, k).alias("best"))
    )
    ranked = best.select("id", F.posexplode("best").alias("place", "own"))
    return ranked.select(
        F.col("id").alias(key),
        (F.col("place") + 1).alias("rank"),
        "own.neighbour",
        "own.distance",
    )


def _broadcast_partition_tree(
    points: DataFrame, num_axes: int, block_rows: int
) -> Broadcast:
    """Build a k-d tree on a sample of the points and broadcast it. Each leaf defines a block."""
    sc = points.sparkSession.sparkContext
    num_points = points.count()
    num_blocks = max(sc.defaultParallelism, math.ceil(num_points / block_rows))
    sample_size = LEAF_POINTS * min(num_blocks, _MAX_BLOCKS)
    sample = points.filter(
        F.pmod(F.xxhash64("id"), num_points + 1) < sample_size
    ).limit(sample_size)
    table = sample.select(
        "group", *(F.col("point")[axis] for axis in range(num_axes))
    ).toArrow()
    groups, *coordinates = (column.to_numpy() for column in table.columns)
    return sc.broadcast(KdTree(np.column_stack(coordinates), groups))


def _assign_blocks(points: DataFrame, outline: Broadcast) -> DataFrame:
    def find_blocks(vectors: pa.Array) -> pa.Array:
        return pa.array(outline.value.homes(_to_matrix(vectors)))

    return points.withColumn("block", F.arrow_udf(find_blocks, "int")("point"))


def _search(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Search each query's ``block``, replacing it with ``neighbour`` and ``distance`` arrays.

    Blocks with many queries are salted, and their candidates are replicated for each salt value.
    """

    def search_block(probes: pa.Table, targets: pa.Table) -> pa.Table:
        if not len(probes):
            return pa.table({})
        targets = targets.sort_by("id").combine_chunks()
        tree = KdTree(_to_matrix(targets["point"]), targets["group"].to_numpy())
        distances, indices = tree.nearest(
            _to_matrix(probes["point"]), probes["group"].to_numpy(), k
        )
        is_valid = np.isfinite(distances)
        result = probes.select(["id", "group", "point"])
        offsets = np.append(0, np.cumsum(is_valid.sum(axis=1)))
        neighbour_ids = targets["id"].chunk(0).take(indices[is_valid])
        for name, values in (
            ("neighbour", neighbour_ids),
            ("distance", distances[is_valid]),
        ):
            result = result.append_column(
                name, pa.ListArray.from_arrays(offsets, values)
            )
        return result

    def group_with_salt(df: DataFrame, salt: Column) -> GroupedData:
        salted = attach_totals(df, salt_counts, ["block"]).select(*df.columns, salt)
        return salted.toDF(*df.columns, "share").groupBy("block", "share")

    queries = save_table(queries, "neighbours")
    num_salts = F.col("shares")
    salt_counts = queries.groupBy("block").agg(
        F.ceil(F.count("*") / block_rows).alias("shares")
    )
    grouped_queries = group_with_salt(queries, F.pmod(F.xxhash64("id"), num_salts))
    grouped_candidates = group_with_salt(
        candidates, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    id_type = queries.schema["id"].dataType.simpleString()
    schema = f"""id {id_type}, group BIGINT, point ARRAY<DOUBLE>, neighbour ARRAY<{id_type}>,
        distance ARRAY<DOUBLE>"""
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_block, schema
    )


def _find_candidate_blocks(
    batches: Iterator[pa.RecordBatch], outline: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    """Emit each row once for every other block within its search radius.

    The radius is the smaller of the k-th neighbour distances in the row's block and in the sample.
    """
    for batch in batches:
        tree = outline.value
        points = _to_matrix(batch["point"])
        sample_radii = tree.nearest(points, batch["group"].to_numpy(), k)[0][:, -1]
        local_radii = [
            d[-1] if len(d) == k else np.inf for d in batch["distance"].to_pylist()
        ]
        local_blocks = tree.homes(points)
        rows = []
        blocks = []
        for block, query_rows in tree.cells_within(
            points, np.minimum(sample_radii, local_radii)
        ):
            rows.append(query_rows[local_blocks[query_rows] != block])
            blocks.append(np.full(len(rows[-1]), block, np.int32))
        probes = batch.select(["id", "group", "point"]).take(np.concatenate(rows))
        yield probes.append_column("block", pa.array(np.concatenate(blocks)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
