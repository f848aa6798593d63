"""Intermediate results kept as Parquet in the session's shared work folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedledger.session import work_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage: later steps neither recompute it nor depend on an
    executor that may be lost, since the files are in the shared folder.
    """
    return _written(df, work_folder(df.sparkSession, label))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``saved`` whose tables are removed when the block ends.

    Results that are read later must be written inside the block, by ``saved``.
    """
    paths: list[str] = []

    def passing(df: DataFrame, label: str) -> DataFrame:
        paths.append(work_folder(spark, label))
        return _written(df, paths[-1])

    try:
        yield passing
    finally:
        for made in paths:
            path = spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")
