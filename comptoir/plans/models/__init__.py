"""Models for segmentation, prediction and scoring."""

from comptoir.plans.models.anomalies import sale_anomaly_scores
from comptoir.plans.models.catalogue import price_elasticity, product_category_fill
from comptoir.plans.models.customers import customer_segments, repeat_purchase_scores
from comptoir.plans.models.forecasts import footfall_forecast, store_sales_forecast
from comptoir.plans.models.lost_sales import lost_sales_estimate

__all__ = [
    "customer_segments",
    "footfall_forecast",
    "lost_sales_estimate",
    "price_elasticity",
    "product_category_fill",
    "repeat_purchase_scores",
    "sale_anomaly_scores",
    "store_sales_forecast",
]
