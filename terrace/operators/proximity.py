"""Grid-based single-linkage clustering without pairwise comparisons.

Two points in a group are linked if they differ by at most ``reach`` on both axes. The plane is
divided into grid cells of that width, so all points in a cell are linked and links can only cross
between adjacent cells. One sweep per cell finds those links, and the clusters are the connected
components of the cell graph. The cost is linear in the number of points, regardless of density.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from terrace.operators.bounded import broadcast_if_small
from terrace.operators.components import BLOCK_EDGES, connected_components
from terrace.sources.scratch import materialize

_CELLS_PER_TILE = 32
_CLUSTER_SALTS = 1024
_MAX_BROADCAST_CELLS = 200_000

# The cell itself and half of its neighbours. Links are symmetric, so this covers the other half too.
_FORWARD_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def _floor_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def _drop_isolated_points(df: DataFrame, by: Sequence[str], reach: int) -> DataFrame:
    """Drop rows that cannot have a neighbour because no other point is within ``reach`` of their tile."""
    tile_width = _CELLS_PER_TILE * (reach + 1)

    def explode_nearby_tiles(axis: str) -> Column:
        return F.explode(
            F.sequence(
                *(
                    _floor_div(F.col(axis) + offset, tile_width)
                    for offset in (-reach, reach)
                )
            )
        )

    candidate_tiles = (
        df.withColumn("_across", explode_nearby_tiles("_x"))
        .withColumn("_up", explode_nearby_tiles("_y"))
        .groupBy(F.xxhash64(*by, "_across", "_up").alias("_tile"))
        .agg(((F.min("_x") < F.max("_x")) | (F.min("_y") < F.max("_y"))).alias("_busy"))
        .filter("_busy")
        .select("_tile")
    )
    tile_id = F.xxhash64(
        *by, _floor_div(F.col("_x"), tile_width), _floor_div(F.col("_y"), tile_width)
    )
    tile_lookup = broadcast_if_small(materialize(candidate_tiles))
    return (
        df.withColumn("_tile", tile_id)
        .join(tile_lookup, "_tile", "left_semi")
        .drop("_tile")
    )


def _cell_id(reach: int, dx: Column | int = 0, dy: Column | int = 0) -> Column:
    """Return the ID of a point's cell, offset by ``(dx, dy)`` cells. IDs along a chain sort close together."""
    cell_x = _floor_div(F.col("_x"), reach + 1) + dx
    cell_y = _floor_div(F.col("_y"), reach + 1) + dy
    return F.concat_ws(" ", "_group", cell_x, cell_y)


def _find_linked_cells(points: DataFrame, reach: int) -> DataFrame:
    """Return the cell pairs ``(a, b)`` connected by at least one pair of linked points.

    Each point is assigned to its own cell and replicated as a probe to the forward neighbours. A probe
    sorts after the target cell's points that are within ``reach`` on the x axis, and is linked if
    their min/max range is within ``reach`` on the y axis.
    """
    y_bounds = points.groupBy("_group", "_cell", "_x").agg(
        F.min("_y").alias("_y"), F.max("_y").alias("_top")
    )
    offsets = F.array(
        *(
            F.struct(F.lit(dx).alias("_right"), F.lit(dy).alias("_up"))
            for dx, dy in _FORWARD_NEIGHBOUR_OFFSETS
        )
    )
    candidates = y_bounds.select("*", F.inline(offsets)).select(
        F.col("_cell").alias("a"),
        _cell_id(reach, F.col("_right"), F.col("_up")).alias("b"),
        "_x",
        "_y",
        "_top",
    )
    is_probe = F.col("a") != F.col("b")
    sweep_position = F.col("_x") + F.when(is_probe, reach).otherwise(0)

    def has_link(window: WindowSpec) -> Column:
        min_y = F.min(F.when(~is_probe, F.col("_y"))).over(window)
        max_y = F.max(F.when(~is_probe, F.col("_top"))).over(window)
        return (
            is_probe & (min_y <= F.col("_top") + reach) & (max_y >= F.col("_y") - reach)
        )

    # Sweep dense cells in slices and compare only min/max values across slices. This bounds the
    # partitions of both windows to O(sqrt(reach)) rows, regardless of the number of points.
    slice_window = Window.partitionBy("b", "_slice").orderBy(sweep_position)
    preceding_slices_window = (
        Window.partitionBy("b")
        .orderBy("_slice")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    slices = (
        candidates.withColumn(
            "_slice", _floor_div(sweep_position, math.isqrt(reach) + 1)
        )
        .withColumn("_linked", has_link(slice_window))
        .groupBy("b", "_slice", "a")
        .agg(
            F.min("_y").alias("_y"),
            F.max("_top").alias("_top"),
            F.bool_or("_linked").alias("_linked"),
        )
    )
    links = slices.withColumn(
        "_linked", F.col("_linked") | has_link(preceding_slices_window)
    )
    return links.filter("_linked").select("a", "b").distinct()


def find_proximity_clusters(
    df: DataFrame,
    by: Sequence[str],
    x: Column,
    y: Column,
    reach: int,
    *,
    block_edges: int = BLOCK_EDGES,
) -> DataFrame:
    """Find clusters of two or more distinct rows using the integer coordinates ``x`` and ``y``.

    ``df`` should contain only the ``by`` columns, which are compared null-safely, and the inputs to ``x``
    and ``y``. Each distinct row in a cluster is returned with ``row_count`` (its number of occurrences),
    ``cluster_size`` and ``first`` (the cluster's first row when ordered by x, then y).
    """
    columns = df.columns
    coords_df = df.withColumns({"_x": x, "_y": y}).dropna(subset=["_x", "_y"])
    points = materialize(
        _drop_isolated_points(coords_df, by, reach)
        .groupBy(*coords_df.columns)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "_group",
            F.to_json(
                F.struct(*(F.col(name).alias(str(i)) for i, name in enumerate(by)))
            ),
        )
        .withColumn("_cell", _cell_id(reach))
    )
    components = connected_components(
        _find_linked_cells(points, reach), block_edges
    ).toDF("_cell", "_cluster")
    members = points.join(
        broadcast_if_small(components, _MAX_BROADCAST_CELLS), "_cell", "left"
    ).withColumns(
        {
            "_cluster": F.coalesce("_cluster", "_cell"),
            "_salt": F.pmod(F.xxhash64("_x", "_y"), F.lit(_CLUSTER_SALTS)),
        }
    )

    # Salt the aggregation and join keys to avoid skew from very large clusters.
    cluster_window = Window.partitionBy("_cluster")
    first_point = F.min(F.struct("_x", "_y", F.struct(*columns).alias("row")))
    cluster_stats = (
        members.groupBy("_cluster", "_salt")
        .agg(F.count("*").alias("cluster_size"), first_point.alias("first"))
        .withColumn("cluster_size", F.sum("cluster_size").over(cluster_window))
        .withColumn("first", F.min("first").over(cluster_window)["row"])
        .filter(F.col("cluster_size") > 1)
    )
    return members.join(cluster_stats, ["_cluster", "_salt"]).select(
        *columns, "row_count", "cluster_size", "first"
    )
