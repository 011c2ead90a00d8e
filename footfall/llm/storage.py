"""Stored intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from footfall.sources.tables import workspace_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table of its own in the shared workspace and read it back.

    The copy cuts the lineage: an executor lost later costs a re-read of its part, and
    steps that use the result twice don't compute it twice.  Every call has a new folder,
    so jobs over different inputs never replace each other's tables.
    """
    spark = df.sparkSession
    folder = f"{workspace_dir(spark)}/footfall-corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
