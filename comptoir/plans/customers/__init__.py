"""Customer reports."""

from comptoir.plans.customers.identity import customer_identity_clusters
from comptoir.plans.customers.profiles import (
    customer_profile,
    customer_rfm,
    customer_summary,
    signup_cohort_retention,
)

__all__ = [
    "customer_identity_clusters",
    "customer_profile",
    "customer_rfm",
    "customer_summary",
    "signup_cohort_retention",
]
