"""Read the stored tables of a folder by name."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from obslake.session import ensure_utc


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``; filters and projections reach the scan."""
    ensure_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the session's storage; a storage error is raised."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def was_written(spark: SparkSession, path: str) -> bool:
    """Whether a write job into the folder has finished."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of a catalog table."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that other readers see whole or not at all; an existing one is an error."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    part = hadoop.Path(target.getParent(), f"_{target.getName()}.{uuid.uuid4().hex}")
    out = fs.create(part, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if fs.exists(target) or not fs.rename(part, target):
        raise FileExistsError(path)
