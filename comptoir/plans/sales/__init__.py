"""Reports on sales and revenue."""

from comptoir.plans.sales.feed import (
    arrival_lag_profile,
    enrich_sales,
    explode_lines,
    preview_sales,
    running_throughput,
)
from comptoir.plans.sales.revenue import (
    basket_profile,
    payment_mix,
    revenue_cube,
    store_revenue,
    store_revenue_trend,
)

__all__ = [
    "arrival_lag_profile",
    "basket_profile",
    "enrich_sales",
    "explode_lines",
    "payment_mix",
    "preview_sales",
    "revenue_cube",
    "running_throughput",
    "store_revenue",
    "store_revenue_trend",
]
