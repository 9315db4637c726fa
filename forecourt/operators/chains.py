"""Expected visits in an absorbing Markov chain with any number of states.

Expected visits are the entries of the fundamental matrix, the inverse of I - Q. The matrix is
partitioned into square tiles and inverted by block Gauss-Jordan elimination, with one Spark step
per diagonal tile and at most four tiles per task at a time. I - Q is diagonally dominant, so no row
swaps are needed. Unlike iterating to convergence, this is exact and does not slow down when a
high-volume account produces very long walks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
)

from forecourt.operators.frames import union_by_name
from forecourt.operators.skew import lookup_join
from forecourt.sources.scratch import materialize


def expected_visits(
    transitions: DataFrame, query_pairs: DataFrame, tile_states: int = 512
) -> DataFrame:
    """Add the expected ``visits`` to ``target``, starting from ``origin``, to each query pair.

    ``transitions`` has one row per (origin, target), with its probability in ``chance``. A state's
    absorption probability is 1 minus the sum of its outgoing probabilities, and absorption must be
    reachable from every state. The initial state counts as a visit.
    """
    endpoints = union_by_name([transitions, query_pairs]).select(
        explode(array("origin", "target")).alias("state")
    )
    states = materialize(endpoints.distinct())
    tiles_per_side = max(math.ceil(states.count() / tile_states), 1)
    tiled = states.withColumn("tile", pmod(F.hash("state"), lit(tiles_per_side)))
    index_in_tile = row_number().over(Window.partitionBy("tile").orderBy("state")) - 1
    state_index = materialize(tiled.withColumn("slot", index_in_tile))
    tile_size = (state_index.agg(F.max("slot")).first()[0] or 0) + 1

    def with_matrix_indices(pairs: DataFrame) -> DataFrame:
        pairs = lookup_join(pairs, state_index.toDF("origin", "i", "row"), "origin")
        return lookup_join(pairs, state_index.toDF("target", "j", "column"), "target")

    matrix = (
        with_matrix_indices(transitions)
        .groupBy("i", "j", "row")
        .agg(
            collect_list(struct("column", (-col("chance")).alias("value"))).alias(
                "cells"
            )
        )
    )
    for pivot in range(tiles_per_side):
        matrix = materialize(_eliminate_pivot(matrix, pivot, tiles_per_side, tile_size))
    cell = get(F.filter("cells", lambda entry: entry["column"] == col("column")), 0)
    joined = with_matrix_indices(query_pairs).join(matrix, ["i", "j", "row"], "left")
    return joined.select(
        *query_pairs.columns, coalesce(cell["value"], lit(0.0)).alias("visits")
    )


def _eliminate_pivot(
    matrix: DataFrame, pivot: int, tiles_per_side: int, tile_size: int
) -> DataFrame:
    """Run one step of block Gauss-Jordan elimination.

    Only non-zero cells are stored. The identity is added to a diagonal tile when it is the pivot.
    """

    def update_tile(tile_key: tuple, operands: pa.Table) -> pa.Table:
        i, j = (index.as_py() for index in tile_key)
        cells = operands["cells"].combine_chunks()
        parent_indices = cells.value_parent_indices().to_numpy()
        columns, values = (field.to_numpy() for field in cells.flatten().flatten())
        dense = np.zeros((4, tile_size, tile_size))
        dense[
            operands["role"].to_numpy()[parent_indices],
            operands["row"].to_numpy()[parent_indices],
            columns,
        ] = values
        tile, pivot_col_tile, pivot_row_tile, pivot_tile = dense
        identity = np.eye(tile_size)
        tile = tile * (pivot not in (i, j))
        pivot_col_tile = -identity if i == pivot else pivot_col_tile
        pivot_row_tile = identity if j == pivot else pivot_row_tile
        result = tile - pivot_col_tile @ np.linalg.solve(
            identity + pivot_tile, pivot_row_tile
        )

        rows, columns = np.nonzero(result)
        fields = [columns.astype(np.int32), result[rows, columns]]
        cells = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.table(
            {
                "i": np.full(tile_size, i, np.int32),
                "j": np.full(tile_size, j, np.int32),
                "row": np.arange(tile_size, dtype=np.int32),
                "cells": pa.ListArray.from_arrays(
                    rows.searchsorted(np.arange(tile_size + 1)), cells
                ),
            }
        )

    tile_indices = explode(sequence(lit(0), lit(tiles_per_side - 1)))
    in_pivot_row = col("i") == pivot
    in_pivot_col = col("j") == pivot
    # The empty row ensures that every tile is computed, even if the pivot tile has no cells.
    empty_row = matrix.sparkSession.range(1).select(
        lit(0).alias("row"), array().alias("cells")
    )
    pivot_tile = union_by_name([matrix.filter(in_pivot_row & in_pivot_col), empty_row])
    operand_dfs = [
        matrix,
        matrix.filter(in_pivot_col).withColumn("j", tile_indices),
        matrix.filter(in_pivot_row).withColumn("i", tile_indices),
        pivot_tile.withColumn("i", tile_indices).withColumn("j", tile_indices),
    ]
    operands = union_by_name(
        df.withColumn("role", lit(role)) for role, df in enumerate(operand_dfs)
    )
    schema = "i int, j int, row int, cells array<struct<column int, value double>>"
    return operands.groupBy("i", "j").applyInArrow(update_tile, schema)
