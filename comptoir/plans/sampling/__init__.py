"""Reproducible sampling and random assignment."""

from comptoir.plans.sampling.draws import (
    assign_from_table,
    assign_weighted,
    sample_by_rate,
    sample_per_group,
)

__all__ = [
    "assign_from_table",
    "assign_weighted",
    "sample_by_rate",
    "sample_per_group",
]
