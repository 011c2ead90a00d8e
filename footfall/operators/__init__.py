"""Table operators: de-duplication, the grid spatial join and ordered-row operators."""

from footfall.operators.dedupe import distinct_rows, events_once
from footfall.operators.ordered import (
    consecutive_pairs,
    make_line,
    sequence_number,
    top_per_group,
    top_rows,
)
from footfall.operators.spatial import grid_levels, hot_cells, reproject_polygons, spatial_join

__all__ = [
    "consecutive_pairs",
    "distinct_rows",
    "events_once",
    "grid_levels",
    "hot_cells",
    "make_line",
    "reproject_polygons",
    "sequence_number",
    "spatial_join",
    "top_per_group",
    "top_rows",
]
