"""Structured Streaming jobs over the live check-in feed, and batch-by-batch merges."""

from footfall.streaming.batches import merge_batches

from footfall.streaming.feed import (
    FeedTables,
    busy_venue_alerts,
    clean_table,
    feed_tables,
    hourly_counts,
    run_feed,
    user_sessions,
)

__all__ = [
    "FeedTables",
    "busy_venue_alerts",
    "clean_table",
    "feed_tables",
    "hourly_counts",
    "merge_batches",
    "run_feed",
    "user_sessions",
]
