"""Catalog and object-store settings for a deployed table format.

The jobs address tables by name through the session catalog.  Deployed, a
named catalog (for example an Iceberg catalog behind a REST or Nessie
service, on S3-compatible storage) is configuration of the session; these
helpers build that configuration so one session profile serves ingest and
queries alike.  Connector jars and versions are the caller's choice.
"""

from __future__ import annotations


def iceberg_catalog_conf(name: str, warehouse: str, catalog_impl: str | None = None,
                         uri: str | None = None, ref: str | None = None,
                         io_impl: str | None = None) -> dict[str, str]:
    """``spark.sql.catalog.<name>.*`` settings of an Iceberg catalog."""
    conf = {
        f"spark.sql.catalog.{name}": "org.apache.iceberg.spark.SparkCatalog",
        f"spark.sql.catalog.{name}.warehouse": warehouse,
        "spark.sql.extensions": "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
    }
    if catalog_impl:
        conf[f"spark.sql.catalog.{name}.catalog-impl"] = catalog_impl
    if uri:
        conf[f"spark.sql.catalog.{name}.uri"] = uri
    if ref:
        conf[f"spark.sql.catalog.{name}.ref"] = ref
    if io_impl:
        conf[f"spark.sql.catalog.{name}.io-impl"] = io_impl
    return conf


def s3a_conf(endpoint: str, path_style: bool = True) -> dict[str, str]:
    """Hadoop S3A settings for an S3-compatible store; credentials come from
    the environment's provider chain, never from code."""
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def versioned_read_sql(table: str, version: str | int) -> str:
    """Read a table version where the format supports it (``VERSION AS OF``)."""
    v = version if isinstance(version, int) else f"'{version}'"
    return f"SELECT * FROM {table} VERSION AS OF {v}"
