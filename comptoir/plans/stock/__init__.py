"""Shelf stock reports."""

from comptoir.plans.stock.timelines import (
    stock_at_sale,
    stock_movement_check,
    stockout_episodes,
)

__all__ = [
    "stock_at_sale",
    "stock_movement_check",
    "stockout_episodes",
]
