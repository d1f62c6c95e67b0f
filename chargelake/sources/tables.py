"""Reading the stored tables and the raw inputs.

Every input is a Parquet table named ``<name>.parquet`` under one folder;
reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargelake.session import configure


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<base>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def scan_pois(spark: SparkSession, base: str) -> DataFrame:
    """Every stored site row and column, unordered."""
    return read_table(spark, base, "stored_pois")


def scan_connections(spark: SparkSession, base: str) -> DataFrame:
    """Every stored connection row and column, unordered."""
    return read_table(spark, base, "stored_connections")
