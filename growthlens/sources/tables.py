"""Readers of the stored input tables, with explicit schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from growthlens import schemas
from growthlens.session import table_path


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "event_log"), schemas.EVENT_LOG_SCHEMA)


def read_event_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "event_landing"), schemas.EVENT_LANDING_SCHEMA)


def read_ab_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "ab_assignment"), schemas.AB_ASSIGNMENT_SCHEMA)


def read_ab_upload_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "ab_upload_raw"), schemas.AB_UPLOAD_RAW_SCHEMA)


def read_experiment_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "experiment_registry"),
                        schemas.EXPERIMENT_REGISTRY_SCHEMA)
