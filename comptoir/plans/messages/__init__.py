"""Publish events to the message bus and read its raw log."""

from comptoir.plans.messages.encodings import (
    encode_dict_text,
    encode_sales,
    format_times,
)
from comptoir.plans.messages.incremental import publish_new_events
from comptoir.plans.messages.raw_log import (
    decode_events,
    message_key_audit,
    republish_messages,
    topic_health,
)
from comptoir.plans.messages.receipts import (
    nest_baskets,
    price_lines,
    publish_sales,
    sale_records,
    withheld_tickets,
)
from comptoir.plans.messages.sensors import (
    footfall_records,
    publish_sensor_events,
    stock_records,
)

__all__ = [
    "decode_events",
    "encode_dict_text",
    "encode_sales",
    "footfall_records",
    "format_times",
    "message_key_audit",
    "nest_baskets",
    "price_lines",
    "publish_new_events",
    "publish_sales",
    "publish_sensor_events",
    "republish_messages",
    "sale_records",
    "stock_records",
    "topic_health",
    "withheld_tickets",
]
