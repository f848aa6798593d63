"""Application settings: destination topic names and ids per profile.

A job binds the seven required settings of its profile before it reads any
feed, and refuses to start when one is missing.  The settings table is tiny
(a few rows per profile), so the bound values are brought to the Spark
driver and used as literals in the plan: routing needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the settings every profile must define.
REQUIRED_SETTINGS = (
    "id",
    "paymentInboundTopic",
    "railsFooOutboundTopic",
    "railsBarOutboundTopic",
    "salesInboundTopic",
    "dbStoreOutboundTopic",
    "esStoreOutboundTopic",
)

DEFAULT_PROFILE = "default"


class MissingSettingsError(RuntimeError):
    """Raised when a profile lacks a required setting."""


def settings_binding(spark: SparkSession, settings: DataFrame, profile: str = DEFAULT_PROFILE) -> DataFrame:
    """One row per required setting: name, value (latest setting_id wins) and present."""
    latest = (
        settings.where(F.col("profile") == F.lit(profile))
        .where(F.col("name").isin(*REQUIRED_SETTINGS))
        .groupBy("name")
        .agg(F.max_by("value", "setting_id").alias("value"))
    )
    required = spark.createDataFrame([(n,) for n in REQUIRED_SETTINGS], "name string")
    return (
        required.join(latest, "name", "left")
        .select("name", "value", F.col("value").isNotNull().alias("present"))
    )


def bind_settings(spark: SparkSession, settings: DataFrame, profile: str = DEFAULT_PROFILE) -> dict[str, str]:
    """Required settings of ``profile`` as a dict; raise when any is missing."""
    rows = settings_binding(spark, settings, profile).collect()
    missing = sorted(r["name"] for r in rows if not r["present"])
    if missing:
        raise MissingSettingsError(
            f"profile {profile!r} lacks required settings: {', '.join(missing)}"
        )
    return {r["name"]: r["value"] for r in rows}
