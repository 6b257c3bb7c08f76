"""Jobs that load data into databases and incrementally updated tables."""

from comptoir.plans.loading.contacts import (
    append_contacts,
    publish_contacts,
    surrogate_keys,
    write_publish_contacts,
)
from comptoir.plans.loading.export import export_database
from comptoir.plans.loading.merges import (
    incremental_daily_revenue,
    merge_contact_messages,
    merge_stock_levels,
)
from comptoir.plans.loading.reference import (
    dimension_keys,
    in_stock_products,
    load_generated_ids,
    load_reference_tables,
    reference_snapshot,
    scan_customer_table,
    table_counts,
)

__all__ = [
    "append_contacts",
    "dimension_keys",
    "export_database",
    "in_stock_products",
    "incremental_daily_revenue",
    "load_generated_ids",
    "load_reference_tables",
    "merge_contact_messages",
    "merge_stock_levels",
    "publish_contacts",
    "reference_snapshot",
    "scan_customer_table",
    "surrogate_keys",
    "table_counts",
    "write_publish_contacts",
]
