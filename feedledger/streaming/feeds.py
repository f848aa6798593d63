"""Continuous forms of the feed jobs on Structured Streaming.

Routing: the feed is read as a stream from its earliest record, classified
with the same expressions as the batch job, and two file-sink queries append
the routed records (one folder per destination topic) and the invalid
records.  A file sink commits each micro-batch's files in its own log, so a
stop or a failure at any point neither loses a record nor delivers one
twice, and readers of the sink folder see committed batches only.

Totals: a streaming aggregation keeps the total per key in checkpointed
state with no expiry and no watermark (every record counts whenever it
arrives).  Each micro-batch's changed totals are appended to a change-log
table tagged with the batch id; the latest row per key is the current
total, readable by lookups while the stream runs.  Replaying a batch after a
failure appends the same rows again, which leaves the latest totals as they
were.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedledger.operators import audit, stages
from feedledger.operators.decode import decode_feed
from feedledger.operators.totals import exact_sum
from feedledger.plans.feeds import key_name
from feedledger.specs import FEED_SCHEMA, ROUTED_SCHEMA, FeedSpec


@dataclass(frozen=True)
class FeedSource:
    """Where a landed feed arrives: a folder of Parquet files, or a pattern
    that matches such folders or files."""

    folder: str
    max_files_per_trigger: int | None = None


def table_source(root: str, spec: FeedSpec) -> FeedSource:
    """The landed feed table of a warehouse root, read as a stream.

    A pattern that matches just the table's name reads it whether it is one
    file or a folder of files; a stream can't be started on a plain file.
    """
    return FeedSource(f"{root.rstrip('/')}/{spec.table}.parque[t]")


def read_feed_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """Stream of landed feed records, files taken oldest first."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    return reader.parquet(source.folder)


def read_kafka_feed(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of a feed topic from a Kafka broker, from the earliest offset,
    in the landed-feed shape (the log position stands in for ``seq``).
    ``max_offsets_per_trigger`` bounds a micro-batch after a long stop."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("seq"),
        "topic",
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("record_ts"),
        "key",
        "value",
    )


@dataclass(frozen=True)
class Trigger:
    """When micro-batches run: everything available, then stop; or every
    ``interval`` while running."""

    available_now: bool = True
    interval: str | None = None

    def apply(self, writer):
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)


def start_routing(
    stream: DataFrame,
    spec: FeedSpec,
    topics: dict[str, str],
    routed_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the routing and reject queries of one feed stream.  The routing
    query reports each micro-batch's stage counts in its progress."""
    frame = stages.classify(stream, spec, topics)
    routed = (
        stages.deliveries(audit.observe_stream_stages(frame, spec), spec)
        .writeStream.format("parquet")
        .partitionBy("topic")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/routed")
    )
    rejected = (
        stages.rejects(frame)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/rejects")
    )
    return (
        trigger.apply(routed).start(routed_dir),
        trigger.apply(rejected).start(rejects_dir),
    )


def stage_counts_when_done(query: StreamingQuery, spec: FeedSpec, poll_seconds: float = 0.2) -> dict[str, int]:
    """Wait for a routing query to end and sum the stage counts of all its
    micro-batches.  A query keeps only its latest reports, so they are
    gathered while it runs."""
    reported: dict[int, dict[str, int]] = {}
    done = False
    while not done:
        done = query.awaitTermination(poll_seconds)
        for progress in query.recentProgress:
            metrics = progress.observedMetrics.get(f"{spec.name}_stages")
            if metrics is not None:
                reported[progress.batchId] = metrics.asDict()
    return {stage: sum(counts[stage] for counts in reported.values()) for stage in audit.STAGES}


def routed_records(spark: SparkSession, routed_dir: str) -> DataFrame:
    """Committed content of a routing sink: seq, topic, key, value.  A sink
    that has not committed a micro-batch yet holds no records."""
    try:
        routed = spark.read.schema(ROUTED_SCHEMA).parquet(routed_dir)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        routed = spark.createDataFrame([], ROUTED_SCHEMA)
    return routed.select("seq", "topic", "key", "value")


def read_routed_stream(spark: SparkSession, routed_dir: str, topic: str, spec: FeedSpec) -> DataFrame:
    """One destination of a routing sink read as a stream and decoded, as a
    downstream consumer of that topic would.  A file-sink folder read as a
    stream yields only committed micro-batches; the topic filter prunes the
    other destination folders."""
    delivered = (
        spark.readStream.schema(ROUTED_SCHEMA)
        .parquet(routed_dir)
        .where(F.col("topic") == F.lit(topic))
        .drop("topic")
    )
    return decode_feed(delivered, spec).select("seq", "key", *spec.fields)


def _append_changes(changelog_dir: str):
    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(changelog_dir)

    return append


def start_totals(
    stream: DataFrame,
    spec: FeedSpec,
    changelog_dir: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Start the continuously kept totals of one feed stream."""
    frame = stages.classify(stream, spec)
    rows = stages.merged(frame, spec).where(
        F.col(spec.total_field).isNotNull() & F.col(spec.amount_field).isNotNull()
    )
    sums = rows.groupBy(F.col(spec.total_field).alias(key_name(spec))).agg(
        exact_sum(spec.amount_field).alias("total")
    )
    # The change log exists from the start, so lookups can read it before
    # the first micro-batch commits.
    empty = stream.sparkSession.createDataFrame(
        [], f"{key_name(spec)} string, total bigint, batch_id bigint"
    )
    empty.write.mode("append").parquet(changelog_dir)
    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(_append_changes(changelog_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    return trigger.apply(writer).start()


def kept_totals(spark: SparkSession, changelog_dir: str, key: str) -> DataFrame:
    """Latest committed total per key from a totals change log."""
    changes = spark.read.parquet(changelog_dir)
    return changes.groupBy(key).agg(F.max_by("total", "batch_id").alias("total"))


def read_state(spark: SparkSession, checkpoint_dir: str, keys: str, values: str) -> DataFrame:
    """Aggregation state as of the last finished micro-batch of a stream.

    ``keys`` and ``values`` are the schemas of the grouping columns and of the
    aggregates' buffers; the state names its fields in its own way, so they are
    matched by place.  A stream that has finished no micro-batch has no state.
    """
    wanted = {"key": StructType.fromDDL(keys), "value": StructType.fromDDL(values)}
    finished = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*")
    try:
        started = not finished.load(f"{checkpoint_dir}/commits").select("path").isEmpty()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        started = False
    if not started:
        return spark.createDataFrame([], f"{keys}, {values}")
    state = spark.read.format("statestore").load(checkpoint_dir)
    return state.select(
        *[
            F.col(side)[state.schema[side].dataType.names[k]].cast(field.dataType).alias(field.name)
            for side, schema in wanted.items()
            for k, field in enumerate(schema)
        ]
    )


def state_totals(spark: SparkSession, checkpoint_dir: str, key: str) -> DataFrame:
    """Totals that a stream has kept up to its last finished micro-batch."""
    return read_state(spark, checkpoint_dir, f"{key} string", "total bigint")


def start_hourly_sales(stream: DataFrame, spec: FeedSpec, checkpoint_dir: str, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Keep sales and their net sum per UTC hour of their stamp, route and type.

    No hour is ever closed, so a late record still corrects its own.  The figures
    live in the query's state, which ``hourly_sales`` reads while it runs.
    """
    frame = stages.accepted(stages.classify(stream, spec))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("record_ts") / 3600) * 3600)
    figures = frame.groupBy(hour.alias("hour"), spec.route_field, spec.branch_field).agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col(f"adj_{spec.amount_field}").cast("decimal(20,0)")).alias("net")
    )
    writer = figures.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint_dir)
    return trigger.apply(writer).start()


def hourly_sales(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """hour, data_store, sales_type, sales and net as of the last finished micro-batch."""
    kept = read_state(spark, checkpoint_dir, "hour timestamp, data_store string, sales_type string", "sales bigint, net bigint")
    return kept.select("hour", "data_store", "sales_type", "sales", F.coalesce("net", F.lit(0)).alias("net"))


def kafka_records(deliveries: DataFrame) -> DataFrame:
    """Routed records in the shape of the Kafka sink: topic, key, value.

    The topic column picks each record's destination, so one query serves
    every destination topic; the key is the record key as received.
    """
    return deliveries.select("topic", "key", "value")


def start_kafka_routing(
    stream: DataFrame,
    spec: FeedSpec,
    topics: dict[str, str],
    bootstrap_servers: str,
    checkpoint_dir: str,
    trigger: Trigger = Trigger(),
) -> StreamingQuery:
    """Deliver routed records of a feed stream to live broker topics.

    The Kafka sink is at-least-once: after a failure, a micro-batch may be
    delivered again, so consumers should tolerate repeats (as they already
    must for replays in the landed feeds).
    """
    frame = stages.classify(stream, spec, topics)
    writer = (
        kafka_records(stages.deliveries(frame, spec))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return trigger.apply(writer).start()
