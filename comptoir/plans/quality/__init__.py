"""Data quality checks on stored data: rules, referential integrity, duplicates and totals."""

from comptoir.plans.quality.audits import (
    basket_total_audit,
    basket_totals,
    orphan_keys,
    reconcile_write,
    resent_sale_suspects,
)
from comptoir.plans.quality.validation import (
    validate_dimensions,
    validate_events,
    validate_sales,
    validate_sensor_readings,
)

__all__ = [
    "basket_total_audit",
    "basket_totals",
    "orphan_keys",
    "reconcile_write",
    "resent_sale_suspects",
    "validate_dimensions",
    "validate_events",
    "validate_sales",
    "validate_sensor_readings",
]
