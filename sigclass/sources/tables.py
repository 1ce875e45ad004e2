"""Reading the input tables of the workload.

Every table is a Parquet dataset named after the table inside one data
folder. Reading goes through ``spark.read.parquet`` so that column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("subjects", "beat_samples", "ecg_records", "replay_lines", "ecg_messages", "device_assignments")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the workload, read from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def beat_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "beat_samples")


def subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subjects")


def ecg_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ecg_records")


def replay_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "replay_lines")


def ecg_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ecg_messages")


def device_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_assignments")
