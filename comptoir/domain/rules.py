"""Row-level validation rules shared by audits, loads and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.domain import values
from comptoir.functions.amounts import basket_total
from comptoir.functions.times import age_in_years, day_of


@dataclass(frozen=True)
class Limits:
    """Configurable limits for event validation. A maximum of ``None`` means no limit."""

    payment_modes: Sequence[str] = tuple(values.PAYMENT_SHARES)
    repeated_products: bool = False
    max_lines: int | None = values.LINE_COUNT_RANGE[1]
    max_quantity: int | None = values.QUANTITY_RANGE[1]
    max_level: int | None = values.STOCK_RANGE[1]
    max_head_count: int | None = values.HEAD_COUNT_RANGE[1]


def _with_upper_bound(
    default_range: tuple[int, int], maximum: int | None
) -> tuple[int, int]:
    return default_range[0], 2**31 - 1 if maximum is None else maximum


def _is_not_null(column: str) -> Column:
    return F.col(column).isNotNull()


def _all_not_null(elements: Column) -> Column:
    """Check that a non-empty array has no nulls. Sorting supports codegen, unlike ``forall``."""
    return F.get(F.sort_array(elements), 0).isNotNull()


def _all_between(elements: Column, low, high) -> Column:
    return (
        _all_not_null(elements)
        & (F.array_min(elements) >= low)
        & (F.array_max(elements) <= high)
    )


def sale_rules(limits: Limits = Limits()) -> dict[str, Column]:
    """Return the validation rules for sales. A null or empty basket passes all per-line rules."""
    product_ids, quantities, prices = (
        F.col("details")[name] for name in ("produit_id", "quantite", "prix_unitaire")
    )
    line_count = F.array_size("details")
    no_lines = line_count.isNull() | (line_count == 0)
    all_priced = (line_count == 0) | (_all_not_null(quantities) & _all_not_null(prices))

    def all_distinct(elements: Column) -> Column:
        return F.array_size(F.array_distinct(elements)) == F.array_size(elements)

    no_duplicates = all_distinct(product_ids) | all_distinct(
        F.array_compact(product_ids)
    )
    quantity_range = _with_upper_bound(values.QUANTITY_RANGE, limits.max_quantity)
    return {
        "client": _is_not_null("client_id"),
        "store": _is_not_null("magasin_id"),
        "time": _is_not_null("date_achat"),
        "payment": F.col("mode_paiement").isin(*limits.payment_modes),
        "line_count": line_count.between(
            *_with_upper_bound(values.LINE_COUNT_RANGE, limits.max_lines)
        ),
        "product": no_lines | _all_not_null(product_ids),
        "repeated_product": F.lit(limits.repeated_products) | no_lines | no_duplicates,
        "quantity": no_lines | _all_between(quantities, *quantity_range),
        "price": no_lines | _all_between(prices, *values.PRICE_RANGE),
        "total": all_priced & (F.col("montant_total") == basket_total()),
    }


def stock_rules(limits: Limits = Limits()) -> dict[str, Column]:
    """Return the validation rules for stock readings."""
    return {
        "device": _is_not_null("capteur_id"),
        "time": _is_not_null("event_time"),
        "product": _is_not_null("produit_id"),
        "store": _is_not_null("magasin_id"),
        "level": F.col("niveau_stock").between(
            *_with_upper_bound(values.STOCK_RANGE, limits.max_level)
        ),
    }


def footfall_rules(limits: Limits = Limits()) -> dict[str, Column]:
    """Return the validation rules for camera head counts."""
    head_count_range = _with_upper_bound(values.HEAD_COUNT_RANGE, limits.max_head_count)
    return {
        "device": _is_not_null("camera_id"),
        "time": _is_not_null("event_time"),
        "head_count": F.col("nombre_clients").between(*head_count_range),
    }


def product_rules() -> dict[str, Column]:
    """Return the validation rules for products."""
    return {
        "category": F.col("categorie").isin(*values.CATEGORIES),
        "price": F.col("prix").between(*values.PRICE_RANGE),
        "stock": F.col("stock").between(*values.STOCK_RANGE),
    }


def customer_rules(as_of: date) -> dict[str, Column]:
    """Return the validation rules a customer must pass, as of the given date, to be loaded."""
    return {
        "sex": F.col("sexe").isin(*values.SEXES),
        "age": age_in_years("date_naissance", as_of).between(*values.AGE_RANGE),
    }


def signup_rules(as_of: date) -> dict[str, Column]:
    """Return the sign-up recency rule. Violations appear in audits but do not block loading."""
    earliest = F.add_months(F.lit(as_of), -12 * values.SIGNUP_YEARS)
    return {"signup": day_of("date_inscription").between(earliest, F.lit(as_of))}


def sensor_rules() -> dict[str, Column]:
    """Return the validation rules for sensors."""
    return {
        "sensor_type": F.col("type_capteur").isin(*values.SENSOR_TYPES),
        "aisle": F.col("emplacement").isin(*values.AISLES),
    }
