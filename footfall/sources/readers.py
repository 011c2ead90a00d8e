"""Typed scans of the raw feeds.

Each reader only declares the schema; column pruning and filter pushdown into the
Parquet scan are left to Catalyst, so a job that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import schemas


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_checkins(spark: SparkSession, path: str) -> DataFrame:
    """Raw check-in deliveries: one row per delivery, re-deliveries included."""
    return spark.read.schema(schemas.CHECKINS).parquet(path)


def scan_polygons(spark: SparkSession, path: str) -> DataFrame:
    """Raw map polygons with free-form tags; ``way`` is in EPSG:3857 metres."""
    return spark.read.schema(schemas.POLYGONS).parquet(path)


def scan_friends(spark: SparkSession, path: str) -> DataFrame:
    """Raw directed friendship edges ``aid -> bid``."""
    return spark.read.schema(schemas.FRIENDS).parquet(path)


def read_checkins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_checkins(spark, _table_path(tables_dir, "checkins"))


def read_polygons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_polygons(spark, _table_path(tables_dir, "osm_polygons"))


def read_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_friends(spark, _table_path(tables_dir, "friends"))
