"""Reports over a classified feed for owners and operators.

Each is one aggregation (partial on the map side) or one narrow filter over
the classified frame, so each costs one read of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedledger.functions.rounding import times_rate
from feedledger.operators.records import card_fee
from feedledger.operators import totals
from feedledger.operators.stages import accepted
from feedledger.specs import CARD_FEE_RATE, FeedSpec


def repeated_ids(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Ids of accepted rows that occur in more than one row.

    rows counts every row (exact copies too), deliveries the distinct landing
    sequence numbers, summed_amount the adjusted amounts of all those rows.
    """
    ident = F.col(spec.id_field)
    return (
        accepted(classified)
        .where(ident.isNotNull())
        .groupBy(ident.alias(spec.id_field))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("seq").alias("deliveries"),
            totals.exact_sum(f"adj_{spec.amount_field}").alias("summed_amount"),
        )
        .where(F.col("rows") > 1)
    )


def unknown_fields(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Top-level payload names outside the schema, with the rows holding them.

    A name repeated inside one object counts once for that row; names in
    nested objects do not count.
    """
    names = F.array_distinct(F.json_object_keys(F.col("value_text")))
    return (
        classified.where(F.col("decoded"))
        .select(F.explode(names).alias("field"))
        .where(~F.col("field").isin(*spec.fields))
        .groupBy(F.lit(spec.name).alias("feed"), "field")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def key_id_mismatches(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Decodable rows whose record key is not the payload id (null equals
    only null), one row per landing sequence number."""
    ident = F.col(spec.id_field)
    return (
        classified.where(F.col("decoded") & ~F.col("key").eqNullSafe(ident))
        .select(F.lit(spec.name).alias("feed"), "seq", "key", ident.alias("id"))
        .dropDuplicates(["feed", "seq"])
    )


def fee_ties(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Card-branch rows whose fee product has a fractional part of exactly
    one half, where the choice of tie rule changes the fee."""
    amount = F.col(spec.amount_field)
    product = times_rate(amount, CARD_FEE_RATE)
    fee = card_fee(amount)
    return classified.where(
        (F.col("branch") == F.lit(spec.adjusted_branch))
        & amount.isNotNull()
        & (product - F.floor(product) == F.lit(0.5))
    ).select(
        "seq",
        spec.branch_field,
        amount.alias("gross"),
        fee.alias("fee"),
        (amount - fee).alias("net"),
    )


def fees_collected(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per topic and raw sales type: records, gross, fee and net of accepted
    card-branch sales; gross = fee + net."""
    amount = F.col(spec.amount_field)
    net = F.col(f"adj_{spec.amount_field}")
    return (
        accepted(classified)
        .where(F.col("branch") == F.lit(spec.adjusted_branch))
        .groupBy("topic", F.col(spec.branch_field).alias("sales_type"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            totals.exact_sum(amount).alias("gross"),
            totals.exact_sum(amount.cast("decimal(20,0)") - net).alias("fee"),
            totals.exact_sum(net).alias("net"),
        )
    )


def conversion_summary(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per topic: accepted converted rows, amounts as received and after
    conversion (each rounded before summing)."""
    return (
        accepted(classified)
        .where(F.col("branch") == F.lit(spec.adjusted_branch))
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("records"),
            totals.exact_sum(spec.amount_field).alias("usd_amount"),
            totals.exact_sum(f"adj_{spec.amount_field}").alias("gbp_amount"),
        )
    )


def payee_only(merged_rows: DataFrame) -> DataFrame:
    """Receiving accounts with no kept balance, and how often they receive.

    Each payment names its payer and its payee; both are emitted as rows of
    one (account, role) column pair and grouped once by account, so a
    single partially aggregated shuffle finds the accounts that receive but
    have no balance (never a payer with a non-null amount), with no join.
    """
    sent = F.col("fromAccount").isNotNull() & F.col("amount").isNotNull()
    roles = F.array(
        F.struct(F.col("toAccount").alias("account"), F.lit(True).alias("received")),
        F.struct(
            F.when(sent, F.col("fromAccount")).alias("account"), F.lit(False).alias("received")
        ),
    )
    per_account = (
        merged_rows.select(F.inline(roles))
        .where(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            F.count_if(F.col("received")).alias("payments"),
            F.bool_or(~F.col("received")).alias("_has_balance"),
        )
    )
    return per_account.where((F.col("payments") > 0) & ~F.col("_has_balance")).select(
        "account", "payments"
    )


def top_by_total(totals: DataFrame, key_name: str, k: int = 100) -> DataFrame:
    """The first ``k`` keys by total descending, ties by key (byte order).

    ``orderBy().limit()`` runs as a per-partition top-k merged on one task,
    so only k rows per partition move; the rank is then taken over those k.
    """
    top = totals.orderBy(F.col("total").desc(), F.col(key_name).asc()).limit(k)
    ranking = Window.orderBy(F.col("total").desc(), F.col(key_name).asc())
    return top.select(F.row_number().over(ranking).cast("int").alias("rank"), key_name, "total")


def late_records(classified: DataFrame, spec: FeedSpec, offset_chunk: int = 1 << 20) -> DataFrame:
    """Records stamped earlier than an earlier record of the same log partition.

    For each record, the greatest time stamp among the records before it in
    its partition (by offset) is found by a running maximum chunked by
    offset, so a long partition is spread over many tasks.  A record is late
    when its own stamp is below that maximum; ``lateness`` is the gap.  Late
    stamps matter because as-of lookups count a record by its stamp.
    """
    landed = classified.select(
        "feed_topic", "feed_partition", "feed_offset", "seq", "record_ts", "disposition"
    )
    # Copies share their position and stamp: count them once, so a hot group
    # of copies is one row in the running maximum, then list each copy.
    copies = landed.groupBy(*landed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    stamped = copies.select(
        "*",
        F.concat_ws("/", F.col("feed_topic"), F.col("feed_partition").cast("string")).alias("_log"),
        F.unix_micros("record_ts").alias("_micros"),
    )
    chunk = F.floor(F.col("feed_offset") / F.lit(offset_chunk))
    ran = totals.running_sums(
        stamped, "_log", ["feed_offset", "seq"], ["_micros"], chunk, prefix="_max", combine="max"
    )
    # The running maximum includes the record itself; a strictly greater
    # maximum means an earlier record was stamped later.
    late = totals.expand_copies(
        ran.where(F.col("_max_micros") > F.col("_micros")), "_copies", ["_log", "seq"]
    )
    return late.select(
        F.lit(spec.name).alias("feed"),
        "seq",
        "feed_partition",
        "feed_offset",
        "record_ts",
        F.timestamp_micros(F.col("_max_micros")).alias("latest_earlier_ts"),
        ((F.col("_max_micros") - F.col("_micros")) / F.lit(1_000_000.0)).alias("lateness_seconds"),
        "disposition",
    )


def rejects_by_reason(classified: DataFrame, spec: FeedSpec) -> DataFrame:
    """Invalid records per failed check and log partition, to point a repair
    at the producer partition that sends bad payloads."""
    return (
        classified.where(F.col("disposition") == F.lit("invalid"))
        .groupBy(F.lit(spec.name).alias("feed"), "reason", "feed_partition")
        .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"))
    )


def replayed_records(feed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per log partition: records, how many of them repeat an earlier record's
    key and value at a later offset, and exact copies of landed rows.

    Payloads are compared by their SHA-256, so the shuffles carry digests and
    not payloads; rows are counted before each shuffle, copies first.
    """
    same = ["feed_partition", "key", "_digest"]
    rows = feed.select("feed_partition", "seq", "key", F.sha2("value", 256).alias("_digest"))
    landed = rows.groupBy("seq", *same).agg(F.count(F.lit(1)).alias("_rows"))
    payloads = landed.groupBy(*same).agg(F.count(F.lit(1)).alias("_records"), F.sum("_rows").alias("_rows"))
    return payloads.groupBy(F.lit(spec.name).alias("feed"), "feed_partition").agg(
        F.sum("_records").alias("records"),
        F.sum(F.col("_records") - 1).alias("replayed"),
        F.sum(F.col("_rows") - F.col("_records")).alias("copies"),
    )


def account_statements(classified: DataFrame) -> DataFrame:
    """Opening position, money sent and received, and closing position of each
    account on each UTC day on which it was part of a payment with an amount.

    Payments are first summed by account and day, so the running position is
    taken over at most one row a day, however busy an account is.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("record_ts") / 86400).cast("int"))
    amount, nothing = F.col("adj_amount").cast("decimal(20,0)"), F.lit(0).cast("decimal(20,0)")
    sides = F.array(
        F.struct(F.col("fromAccount").alias("account"), amount.alias("sent"), nothing.alias("received")),
        F.struct(F.col("toAccount").alias("account"), nothing.alias("sent"), amount.alias("received")),
    )
    moved = accepted(classified).where(F.col("adj_amount").isNotNull()).select(day.alias("day"), F.inline(sides))
    daily = (
        moved.where(F.col("account").isNotNull())
        .groupBy("account", "day")
        .agg(F.sum("sent").alias("sent"), F.sum("received").alias("received"))
    )
    change = F.col("received") - F.col("sent")
    closing = F.sum(change).over(Window.partitionBy("account").orderBy("day"))
    position = daily.withColumn("closing", closing).withColumn("opening", F.col("closing") - change)
    amounts = [F.col(c).cast("bigint").alias(c) for c in ("opening", "sent", "received", "closing")]
    return position.select("account", "day", *amounts)


def latest_events(routed: DataFrame, spec: FeedSpec) -> DataFrame:
    """The latest routed row of each event id and topic; rows without an id
    are all kept, exact copies once."""
    columns = ["topic", "seq", *spec.fields]
    event = F.col(spec.id_field)
    own = F.when(event.isNull(), F.col("seq"))
    latest = routed.groupBy("topic", event.alias("_event"), own.alias("_own")).agg(
        F.max_by(F.struct(*columns), "seq").alias("_row")
    )
    return latest.select("_row.*")


#: Spaces that don't show: the space and the zero-width space.
UNSEEN = " \u200b"


def folded(key: Column) -> Column:
    """``key`` without spaces, full-width characters as plain ones, a-z as A-Z."""
    plain = [chr(c) for c in range(0x21, 0x7F)]
    wide = "".join(chr(ord(c) + 0xFEE0) for c in plain)
    lower = "".join(c for c in plain if "a" <= c <= "z")
    narrowed = F.translate(key, wide + UNSEEN, "".join(plain))
    return F.translate(narrowed, lower, lower.upper())


def look_alikes(kept: DataFrame) -> DataFrame:
    """Kept totals (store, key, total) whose key others of the store fold to, too.

    Joint totals are summed first, one row for each folded text, so even a text
    with very many spellings is never gathered in one task.
    """
    named = kept.select("store", "key", folded(F.col("key")).alias("folded"), "total")
    joint = named.groupBy("store", "folded").agg(F.count("*").alias("spellings"), totals.exact_sum("total").alias("joint_total"))
    shared = joint.where("spellings > 1").drop("spellings")
    return named.join(shared, ["store", "folded"]).select("store", "key", "folded", "total", "joint_total")
