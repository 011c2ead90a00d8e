"""Building blocks shared by the analyses: clean events, polygon layers and visits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.functions.tags import has_tags, tag
from footfall.operators.dedupe import events_once
from footfall.functions.geometry import bbox, reproject_bbox
from footfall.operators.spatial import BOX_COLUMN, grid_levels, reproject_polygons, spatial_join
from footfall.sources.schemas import EVENT_COLUMNS


@dataclass(frozen=True)
class GridOptions:
    """Tuning of the spatial join.

    ``cell_size`` is in degrees; 0.001 is roughly 80-110 m, a few buildings per cell.
    Cells holding more than ``rows_per_split`` points are salted.
    """

    cell_size: float = 0.001
    max_cells_per_axis: int = 16
    rows_per_split: int = 250_000
    source_srid: int = 3857


DEFAULT_GRID = GridOptions()


def checkin_events(checkins: DataFrame) -> DataFrame:
    """One row per check-in event (earliest delivery), without the delivery time."""
    return events_once(checkins).select(*EVENT_COLUMNS)


def tagged_polygons(polygons: DataFrame, *required_keys: str, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Polygon rows holding every key in ``required_keys`` (any value), with the
    ``amenity`` and ``building`` values pulled out and ``way`` in degrees.

    Rows are kept as given: a re-imported row stays a second row.
    """
    rows = polygons.where(has_tags(*required_keys)) if required_keys else polygons
    rows = rows.select(
        "osm_id",
        tag("amenity").alias("amenity"),
        tag("building").alias("building"),
        has_tags("amenity").alias("has_amenity"),
        "way",
        reproject_bbox(bbox("way"), grid.source_srid).alias(BOX_COLUMN),
    )
    return reproject_polygons(rows, "way", grid.source_srid)


def objects_with_building_rows(polygons: DataFrame, grid: GridOptions = DEFAULT_GRID) -> DataFrame:
    """Every row of each ``osm_id`` that has at least one row tagged ``building``.

    Rows of one object are pieces of one footprint, so a point in any piece is in
    the object.
    """
    building_ids = polygons.where(has_tags("building")).select("osm_id")
    rows = polygons.join(building_ids.distinct(), "osm_id", "left_semi")
    return tagged_polygons(rows, grid=grid)


def match_points(events: DataFrame, polygons: DataFrame, raw_checkins: DataFrame | None = None,
                 grid: GridOptions = DEFAULT_GRID, levels: list[int] | None = None) -> DataFrame:
    """Every (event, polygon row) pair where the polygon contains the event's point.

    ``raw_checkins`` (the undeduplicated scan) is used only to find hot grid cells, so
    counting point density never re-runs the de-duplication shuffle.  ``levels`` (from
    ``polygon_levels``) skips probing ``polygons``; pass it when ``polygons`` depends on
    an expensive plan, so the probe does not run that plan a second time.
    """
    return spatial_join(
        events,
        polygons,
        geom="geom",
        way="way",
        cell_size=grid.cell_size,
        max_cells_per_axis=grid.max_cells_per_axis,
        salt_key="checkin_id",
        density=raw_checkins,
        rows_per_split=grid.rows_per_split,
        levels=levels,
    )


def polygon_levels(polygons: DataFrame, grid: GridOptions = DEFAULT_GRID) -> list[int]:
    """The grid levels a polygon layer needs (a tiny job over the polygons only)."""
    return grid_levels(polygons, "way", grid.cell_size, grid.max_cells_per_axis)
