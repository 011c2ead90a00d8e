"""Column expressions: tags, clock time, reprojection, containment and distance."""
from footfall.functions.geometry import (
    bbox,
    contains_point,
    has_coordinates,
    reproject_way,
    shell_is_usable,
)
from footfall.functions.tags import has_tags, place_type, tag
from footfall.functions.temporal import (
    clock_hour,
    clock_seconds,
    concat_label,
    day_part,
    day_type,
    elapsed_minutes,
    event_epoch_seconds,
    event_timestamp,
    is_clock_time,
    speed_kmh,
    week_start,
)

__all__ = [
    "bbox",
    "clock_hour",
    "clock_seconds",
    "concat_label",
    "contains_point",
    "day_part",
    "day_type",
    "elapsed_minutes",
    "event_epoch_seconds",
    "event_timestamp",
    "has_coordinates",
    "has_tags",
    "is_clock_time",
    "place_type",
    "reproject_way",
    "shell_is_usable",
    "speed_kmh",
    "tag",
    "week_start",
]
