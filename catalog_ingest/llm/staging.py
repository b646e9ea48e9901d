"""Intermediate tables in the shared folder, so that lost executors cost a reread only."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from catalog_ingest.session import new_work_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    Compressed and columnar, with row counts known to the planner, which a
    plain checkpoint is not.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(name: str, columns: Iterable[str]) -> str:
    """``name``, with underscores in front until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
