"""Static description of the two feeds.

Payments and sales go through the same steps: decode, allow-list on a route
field, split on a branch field, adjust the amount on one branch, route by the
route field, and total by a grouping field.  ``FeedSpec`` names the columns,
literals and setting names each step uses, so the operators are written once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of a landed feed table: one row per log record as read from a topic.
FEED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("topic", StringType()),
        StructField("feed_partition", IntegerType()),
        StructField("feed_offset", LongType()),
        StructField("record_ts", TimestampType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

# Columns of routed records as written, the destination (a folder per
# topic) last.
ROUTED_SCHEMA = StructType(
    [
        StructField("seq", LongType()),
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
    ]
)

# Disposition labels given to every feed record.
ACCEPTED = "accepted"
UNSUPPORTED_ROUTE = "unsupported_route"
UNMATCHED_BRANCH = "unmatched_branch"
INVALID = "invalid"
DISPOSITIONS = (ACCEPTED, UNSUPPORTED_ROUTE, UNMATCHED_BRANCH, INVALID)

# Reason for an undecodable record, shared by both feeds.
UNDECODABLE = "undecodable"


@dataclass(frozen=True)
class FeedSpec:
    """Columns, literals and settings of one feed.

    ``routes`` maps each supported value of ``route_field`` to the name of the
    setting that holds its destination topic.  ``branches`` maps each matched
    value of ``branch_field`` (upper-cased first when ``branch_upper``) to its
    branch label.  ``adjusted_branch`` is the branch whose amount is changed.
    ``total_field`` is grouped into the kept totals, whose key column is
    named ``total_key``.  ``payload_schema`` is the typed row decoding gives.
    """

    name: str
    table: str
    fields: tuple[str, ...]
    id_field: str
    amount_field: str
    route_field: str
    routes: tuple[tuple[str, str], ...]
    branch_field: str
    branches: tuple[tuple[str, str], ...]
    branch_upper: bool
    adjusted_branch: str
    total_field: str
    total_key: str
    store: str
    null_route_reason: str | None
    null_branch_reason: str
    null_amount_reason: str

    @property
    def route_values(self) -> tuple[str, ...]:
        return tuple(v for v, _ in self.routes)

    @property
    def branch_values(self) -> tuple[str, ...]:
        return tuple(v for v, _ in self.branches)

    @property
    def adjusted_value(self) -> str:
        return next(v for v, label in self.branches if label == self.adjusted_branch)

    @property
    def payload_schema(self) -> StructType:
        return StructType(
            [
                StructField(f, LongType() if f == self.amount_field else StringType())
                for f in self.fields
            ]
        )


PAYMENTS = FeedSpec(
    name="payments",
    table="payment_feed",
    # Payment payload fields, in declaration (and JSON output) order.
    fields=("paymentId", "amount", "currency", "toAccount", "fromAccount", "rails"),
    id_field="paymentId",
    amount_field="amount",
    route_field="rails",
    # Supported rails and the settings naming their destination topics.
    routes=(
        ("BANK_RAILS_FOO", "railsFooOutboundTopic"),
        ("BANK_RAILS_BAR", "railsBarOutboundTopic"),
    ),
    branch_field="currency",
    # Currency branches, matched case-sensitively.
    branches=(("GBP", "currency-gbp"), ("USD", "currency-usd")),
    branch_upper=False,
    adjusted_branch="currency-usd",
    total_field="fromAccount",
    total_key="account",
    store="balance",
    null_route_reason="null_rails",
    null_branch_reason="null_currency",
    null_amount_reason="null_usd_amount",
)

SALES = FeedSpec(
    name="sales",
    table="sales_feed",
    # Sale payload fields, in declaration (and JSON output) order.
    fields=("eventId", "salesType", "salesAmount", "dataStore"),
    id_field="eventId",
    amount_field="salesAmount",
    route_field="dataStore",
    # Supported data stores and the settings naming their destination topics.
    routes=(("DB", "dbStoreOutboundTopic"), ("ES", "esStoreOutboundTopic")),
    branch_field="salesType",
    # Sales-type branches, matched on the upper-cased type.
    branches=(("CASH", "sales-type-cash"), ("CARD", "sales-type-card")),
    branch_upper=True,
    adjusted_branch="sales-type-card",
    total_field="salesType",
    total_key="sales_type",
    store="totalAmount",
    null_route_reason=None,
    null_branch_reason="null_sales_type",
    null_amount_reason="null_card_amount",
)

# Fixed rates of the two adjustments, applied in IEEE double precision.
USD_TO_GBP_RATE = 0.8
CARD_FEE_RATE = 0.0025
CONVERTED_CURRENCY = "GBP"

FEEDS = {PAYMENTS.name: PAYMENTS, SALES.name: SALES}
