"""Total weight of graph walks of any length, computed by matrix closure instead of traversal."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.sources.scratch import LoopState

TILE_SIZE = 256


def sum_walk_weights(
    edges: DataFrame, num_nodes: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Sum the weights of all walks, where a walk's weight is the product of its edge weights.

    Input and output have ``source``, ``target`` and ``weight`` columns, with 0-based node ids. The
    output covers closed walks and walks that start or end in one of the first ``tile_size`` nodes.
    All sums must converge, as they do for the transient states of an absorbing Markov chain.

    The matrix is stored as square tiles. Each pass allows one more tile's nodes as intermediate
    nodes, from last to first (Kleene's algorithm), and drops the tiles that no later pass needs.
    Give the highest-degree nodes the lowest ids to keep the other tiles sparse. No subtraction is
    involved, so node pairs without a walk produce no row.
    """
    cell = F.struct(
        (F.col("source") % tile_size * tile_size + F.col("target") % tile_size).alias(
            "at"
        ),
        "weight",
    )
    tile_keys = [
        F.expr(f"int({endpoint} DIV {tile_size})") for endpoint in ("source", "target")
    ]
    tiles = (
        edges.groupBy(tile_keys)
        .agg(F.collect_list(cell))
        .toDF("row", "column", "cells")
    )
    state = LoopState()
    for pivot in reversed(range(-(-num_nodes // tile_size))):
        tiles = _run_closure_pass(
            state.replace(tiles), pivot, (num_nodes - 1) // tile_size, tile_size
        )
    return (
        tiles.select("row", "column", F.inline("cells"))
        .selectExpr(
            f"row * {tile_size} + at DIV {tile_size} AS source",
            f"column * {tile_size} + at % {tile_size}",
            "weight",
        )
        .toDF("source", "target", "weight")
        .filter(f"source = target OR least(source, target) < {tile_size}")
    )


def _run_closure_pass(
    tiles: DataFrame, pivot: int, last_tile: int, tile_size: int
) -> DataFrame:
    row = F.col("row")
    column = F.col("column")
    last_pending = max(pivot - 1, 0)
    all_cols, pending_cols = (
        F.sequence(F.lit(0), F.lit(end)) for end in (last_tile, last_pending)
    )
    required_cols = F.when(row <= last_pending, all_cols).otherwise(
        F.array_append(pending_cols, row)
    )
    incoming = tiles.filter(column == pivot).select(
        row, F.explode(required_cols), "cells"
    )
    outgoing = tiles.filter(row == pivot).select(
        column, F.col("cells").alias("outward")
    )
    pivot_tile = (
        tiles.filter((row == pivot) & (column == pivot)).select("cells").scalar()
    )
    via_pivot = incoming.toDF("row", "column", "inward").join(outgoing, "column")
    cells = _update_closure_tile(tile_size, "cells", "inward", pivot_tile, "outward")
    return (
        tiles.filter(F.array_contains(required_cols, column))
        .join(via_pivot, ["row", "column"], "full")
        .select(row, column, cells.alias("cells"))
    )


def _update_closure_tile(tile_size: int, *operands: Column | str) -> Column:
    """Compute ``direct + incoming @ (I + pivot + pivot^2 + ...) @ outgoing``; null tiles are zero."""

    def to_dense(cells: pa.ListScalar) -> np.ndarray:
        matrix = np.zeros(tile_size * tile_size)
        if cells.is_valid:
            matrix[cells.values.field("at").to_numpy()] = cells.values.field("weight")
        return matrix.reshape(tile_size, tile_size)

    def update_tile(*tiles: pa.ListScalar) -> pa.StructArray:
        direct, incoming, pivot_power, outgoing = map(to_dense, tiles)
        while pivot_power.any():
            incoming += incoming @ pivot_power
            pivot_power = pivot_power @ pivot_power
            pivot_power[pivot_power < np.finfo(float).tiny ** 0.5] = 0
        weights = (direct + incoming @ outgoing).ravel()
        indices = np.flatnonzero(weights)
        return pa.StructArray.from_arrays([indices, weights[indices]], ["at", "weight"])

    @F.arrow_udf("array<struct<at long, weight double>>")
    def update_tiles_udf(*columns: pa.Array) -> pa.Array:
        cells = list(map(update_tile, *columns))
        offsets = np.cumsum([0, *map(len, cells)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, pa.concat_arrays(cells))

    return update_tiles_udf(*operands)
