"""Reading tables stored as Parquet: one file or folder per table under a base folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``.

    Parquet keeps the schema, and Catalyst pushes filters and column selections
    of the later steps into this scan.
    """
    return spark.read.parquet(table_path(base, name))


#: Behind this prefix, repeated if a column has such a name already, a folder is named by a column that the files hold too.
FOLDER_PREFIX = "by_"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a previously exported table (for example the decoded job table).

    Columns that only name its folders are left out if they repeat a column of the files.
    """
    table = spark.read.parquet(path)
    in_files = spark.read.option("recursiveFileLookup", "true").parquet(path).columns
    copies = [c for c in table.columns if c not in in_files and any(
        c.endswith(FOLDER_PREFIX + name) and not c.removesuffix(name).replace(FOLDER_PREFIX, "") for name in in_files)]
    return table.drop(*copies)
