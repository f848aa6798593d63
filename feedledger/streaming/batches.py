"""Tables that the micro-batches of a stream extend, each batch exactly once.

A batch writes its rows to partitions named after the attempt, and then one line
to a log.  Rows count from that line on: an attempt that fails before it leaves
rows that nobody reads, and a batch that runs again after it does nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: After so many batches all keys are written again, so that no more than this many
#: batches are read to find the latest row of each key.
WHOLE_EVERY = 32
LOG_SCHEMA = "batch_id bigint, attempt string, whole boolean"


@dataclass(frozen=True)
class BatchTables:
    """The tables under ``base`` and the log of the batches that extended them."""

    base: str

    def _read(self, spark: SparkSession, name: str, schema: StructType | str, *below: str) -> DataFrame:
        """A table as written, or parts of it; no rows before the first write."""
        reader = spark.read.schema(schema).option("basePath", f"{self.base}/{name}")
        try:
            return reader.parquet(*[f"{self.base}/{name}{part}" for part in below or ("",)])
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], schema)

    def log(self, spark: SparkSession) -> DataFrame:
        """batch_id and attempt of each finished batch; whole marks those that
        wrote all keys of their tables again, not only the changed ones."""
        return self._read(spark, "log", LOG_SCHEMA)

    def rows(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """All rows of table ``name`` that finished batches wrote."""
        written = self._read(spark, name, f"{schema}, attempt string")
        return written.join(self.log(spark).select("attempt"), "attempt", "left_semi").drop("attempt")

    def latest(self, spark: SparkSession, name: str, schema: str, key: str) -> DataFrame:
        """The latest row of each key.  Only batches since the last whole one are read."""
        log = self.log(spark)
        last_whole = log.where("whole").agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        recent = log.where(F.col("batch_id") >= last_whole).collect()
        if not recent:
            return spark.createDataFrame([], schema)
        rows = self._read(spark, name, f"{schema}, attempt string", *[f"/attempt={r['attempt']}" for r in recent])
        order = F.element_at(F.create_map(*[F.lit(x) for r in recent for x in (r["attempt"], r["batch_id"])]), F.col("attempt"))
        columns = rows.drop("attempt").columns
        return rows.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("_latest")).select("_latest.*")

    def extend(self, make: Callable[[DataFrame, bool], Iterator[tuple[str, DataFrame]]]) -> Callable[[DataFrame, int], None]:
        """A batch writer for ``foreachBatch``.

        ``make`` gets a batch, and whether it is to write all keys again, and
        yields table names with the rows to add, which are written one by one.
        Rows with a topic go to a folder of that topic.
        """

        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            if not self.log(spark).where(F.col("batch_id") == batch_id).isEmpty():
                return
            attempt, whole = uuid.uuid4().hex, batch_id % WHOLE_EVERY == WHOLE_EVERY - 1
            for name, rows in make(batch, whole):
                if "topic" in rows.columns:
                    by_topic = rows.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy("topic", "attempt")
                    by_topic.parquet(f"{self.base}/{name}")
                else:
                    rows.write.parquet(f"{self.base}/{name}/attempt={attempt}")
            line = spark.createDataFrame([(batch_id, attempt, whole)], LOG_SCHEMA)
            line.coalesce(1).write.mode("append").parquet(f"{self.base}/log")

        return write
