"""Tables of a feed warehouse: one Parquet dataset per table under a root.

Every reader takes the root folder as an argument.  Feeds are read with an
explicit schema, so there is no inference pass over the files and a stream
can read the same folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedledger.specs import FEED_SCHEMA, FeedSpec


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, spec: FeedSpec) -> DataFrame:
    """Batch read of a landed feed with the explicit feed schema, in the
    splits that its files give."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(root, spec.table))


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or one without rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
