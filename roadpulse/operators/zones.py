"""Connected-component labelling that groups adjacent grid cells into zones.

Adjacency is local, so most edges fall within a small map tile. Components are resolved per tile,
then edges that cross tile borders are resolved within progressively larger tiles. Three tile
sizes cover the globe regardless of zone length, and the grid bounds the data held by each task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from roadpulse.operators.joins import lookup_join
from roadpulse.runtime import checkpoint

# Tile side lengths in cells, each a multiple of the previous one. The last spans every cell index.
TILE_CELLS = (256, 4096, 1 << 34)

# Makes all cell indices positive and shifts tile borders off the equator and the prime meridian.
_CELL_INDEX_OFFSET = (1 << 32) + 1000
# Adjacency is symmetric, so four of a cell's eight neighbours are enough to find every edge.
_NEIGHBOUR_OFFSETS = "array(struct(0, 1), struct(1, -1), struct(1, 0), struct(1, 1))"


def label_connected_components(
    cells_df: DataFrame, tile_sizes: Sequence[int] = TILE_CELLS
) -> DataFrame:
    """Set each cell's `zone_id` to the minimum id in its connected component.

    `cells_df` has one row per `cell_lat` and `cell_lon`, each with a unique `zone_id`, and
    should be checkpointed. Cells are adjacent if they share a side or a corner (8-connectivity).
    """
    edges_df = checkpoint(_build_adjacency_edges(cells_df, tile_sizes))
    used_sizes = sorted(
        row.tile_cells for row in edges_df.select("tile_cells").distinct().collect()
    )
    for tile_size in used_sizes:
        edges_by_tile = edges_df.filter(col("tile_cells") == tile_size).groupBy(
            "tile_lat", "tile_lon"
        )
        id_mapping_df = checkpoint(
            edges_by_tile.applyInArrow(_merge_zones, "old_id long, new_id long")
        )
        cells_df = _remap_zone_ids(cells_df, "zone_id", id_mapping_df)
        if tile_size != used_sizes[-1]:
            remaining_edges_df = edges_df.filter(col("tile_cells") > tile_size)
            edges_df = _remap_zone_ids(
                _remap_zone_ids(remaining_edges_df, "from_id", id_mapping_df),
                "to_id",
                id_mapping_df,
            )
    return cells_df


def _build_adjacency_edges(cells_df: DataFrame, tile_sizes: Sequence[int]) -> DataFrame:
    """Return one edge per pair of adjacent cells, with the smallest tile that contains both."""
    shifted_df = cells_df.selectExpr(
        f"cell_lat + {_CELL_INDEX_OFFSET} AS lat",
        f"cell_lon + {_CELL_INDEX_OFFSET} AS lon",
        "zone_id",
    )
    src_df = shifted_df.selectExpr(
        "*", f"inline({_NEIGHBOUR_OFFSETS}) AS (north, east)"
    ).selectExpr(
        "lat",
        "lon",
        "zone_id AS from_id",
        "lat + north AS to_lat",
        "lon + east AS to_lon",
    )
    dst_df = shifted_df.toDF("to_lat", "to_lon", "to_id")
    shared_tile_cases = " ".join(
        f"WHEN lat DIV {n} = to_lat DIV {n} AND lon DIV {n} = to_lon DIV {n} THEN {n}"
        for n in tile_sizes
    )
    return src_df.join(dst_df, ["to_lat", "to_lon"]).selectExpr(
        "from_id",
        "to_id",
        f"CASE {shared_tile_cases} END AS tile_cells",
        "lat DIV tile_cells AS tile_lat",
        "lon DIV tile_cells AS tile_lon",
    )


def _remap_zone_ids(df: DataFrame, id_col: str, id_mapping_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        df, id_mapping_df.withColumnRenamed("old_id", id_col), [id_col]
    )
    return joined_df.withColumn(id_col, coalesce("new_id", id_col)).select(*df.columns)


def _merge_zones(links: pa.Table) -> pa.Table:
    """Map the ids in one tile to their component's minimum id, by hooking and pointer jumping."""
    edges = np.stack([links["from_id"].to_numpy(), links["to_id"].to_numpy()])
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(ids.size)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        min_roots, max_roots = np.sort(root[endpoints], axis=0)
        np.minimum.at(root, max_roots, min_roots)
        while (root != root[root]).any():
            root = root[root]
    is_remapped = ids != ids[root]
    return pa.table({"old_id": ids[is_remapped], "new_id": ids[root][is_remapped]})
