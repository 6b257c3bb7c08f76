"""Structured Streaming jobs.

Each is a :class:`~comptoir.streaming.job.StreamJob` that accepts any stream with a matching schema.
The functions exported here take ``(spark, data_dir)`` and run a job on the tables in ``data_dir``.
"""

from comptoir.streaming.aggregates import (
    stream_customer_visits,
    stream_latest_stock,
    stream_sales_rate,
    stream_store_footfall,
)
from comptoir.streaming.alerts import (
    stream_card_sharing_alerts,
    stream_low_stock_alerts,
    stream_sales_after_stockout,
)
from comptoir.streaming.delivery import stream_archive_topics, stream_fan_out_sales
from comptoir.streaming.end_to_end import retail_end_to_end
from comptoir.streaming.ingest import (
    quarantine_replay,
    stream_ingest_sales,
    stream_ingest_sensor_events,
)
from comptoir.streaming.ledger import consolidate_sales_feeds
from comptoir.streaming.trending import stream_trending_products

__all__ = [
    "consolidate_sales_feeds",
    "quarantine_replay",
    "retail_end_to_end",
    "stream_archive_topics",
    "stream_card_sharing_alerts",
    "stream_customer_visits",
    "stream_fan_out_sales",
    "stream_ingest_sales",
    "stream_ingest_sensor_events",
    "stream_latest_stock",
    "stream_low_stock_alerts",
    "stream_sales_after_stockout",
    "stream_sales_rate",
    "stream_store_footfall",
    "stream_trending_products",
]
