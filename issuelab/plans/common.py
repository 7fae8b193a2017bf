"""Shared helpers for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from issuelab.sources.tables import read_table


class Tables:
    """Lazy access to the stored tables of one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.location, name)
