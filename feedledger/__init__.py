"""feedledger: payment and sales event feeds processed as Spark jobs.

A feed is a table (or a stream) of log records with a ``key`` and a JSON
``value``.  The library decodes each record against a fixed payload schema,
gives it a disposition (accepted, dropped or invalid), adjusts amounts
(currency conversion, card fee), routes accepted records to destination
topics and keeps totals per paying account or per sales type.  Every step is
a ``DataFrame -> DataFrame`` function built from native column expressions, so
the same code runs as a batch job over Parquet tables and as a Structured
Streaming query.
"""

from feedledger.specs import PAYMENTS, SALES, FeedSpec

__all__ = ["FeedSpec", "PAYMENTS", "SALES"]
