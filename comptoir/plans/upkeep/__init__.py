"""Table maintenance: compaction and personal data erasure."""

from comptoir.plans.upkeep.compaction import compact_sales_table
from comptoir.plans.upkeep.erasure import erase_lapsed_customers

__all__ = ["compact_sales_table", "erase_lapsed_customers"]
