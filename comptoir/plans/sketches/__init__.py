"""Approximate aggregations with bounded error, for metrics that are costly to compute exactly."""

from comptoir.plans.sketches.estimates import (
    approx_basket_quantiles,
    approx_best_sellers,
    approx_distinct_customers,
    approx_rolling_active_customers,
    approx_store_overlap,
)

__all__ = [
    "approx_basket_quantiles",
    "approx_best_sellers",
    "approx_distinct_customers",
    "approx_rolling_active_customers",
    "approx_store_overlap",
]
