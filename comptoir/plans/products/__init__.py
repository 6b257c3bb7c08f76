"""Reports on the product catalogue, pricing and co-purchases."""

from comptoir.plans.products.catalogue import (
    catalogue_profile,
    format_labels,
    price_deviation,
    price_history,
    product_abc_classes,
    top_products_per_store,
)
from comptoir.plans.products.co_purchases import (
    frequent_itemsets,
    product_affinity_groups,
    product_centrality,
    product_pair_rules,
)

__all__ = [
    "catalogue_profile",
    "format_labels",
    "frequent_itemsets",
    "price_deviation",
    "price_history",
    "product_abc_classes",
    "product_affinity_groups",
    "product_centrality",
    "product_pair_rules",
    "top_products_per_store",
]
