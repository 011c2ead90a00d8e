"""Readers for the raw feeds and helpers that store intermediate tables."""

from footfall.sources.readers import (
    read_checkins,
    read_friends,
    read_polygons,
    scan_checkins,
    scan_friends,
    scan_polygons,
)
from footfall.sources.tables import (
    materialize_table,
    reliable_checkpoint,
    replace_table,
    table_location,
    workspace_dir,
)

__all__ = [
    "materialize_table",
    "read_checkins",
    "read_friends",
    "read_polygons",
    "reliable_checkpoint",
    "replace_table",
    "scan_checkins",
    "scan_friends",
    "scan_polygons",
    "table_location",
    "workspace_dir",
]
