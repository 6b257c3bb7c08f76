"""Expressions for monetary amounts and counts. Amounts are decimal to make sums deterministic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName, as_column

PRICE_TYPE = "decimal(12,2)"
SALE_TOTAL_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(38,2)"


def money(value: ColumnOrName) -> Column:
    """Cast to ``PRICE_TYPE``, rounding half up to the nearest cent."""
    return as_column(value).cast(PRICE_TYPE)


def line_amount(
    quantity: ColumnOrName = "quantite", price: ColumnOrName = "prix_unitaire"
) -> Column:
    """Return quantity times unit price, or null if either is null."""
    return as_column(quantity) * money(price)


def is_priced(line: Column) -> Column:
    """Check that a line item has both a quantity and a unit price."""
    return line["quantite"].isNotNull() & line["prix_unitaire"].isNotNull()


def basket_total(details: ColumnOrName = "details") -> Column:
    """Sum the non-null line amounts in each row's basket. Return null for a null basket."""

    def add_line_amount(acc: Column, line: Column) -> Column:
        amount = line_amount(line["quantite"], line["prix_unitaire"])
        return (acc + zero_if_null(amount)).cast(AMOUNT_TYPE)

    return F.aggregate(details, F.lit(0).cast(AMOUNT_TYPE), add_line_amount)


def basket_units(details: ColumnOrName = "details") -> Column:
    """Sum the non-null quantities in each row's basket. Return null for a null basket."""
    quantities = as_column(details)["quantite"]
    return F.aggregate(
        quantities, F.lit(0).cast("long"), lambda acc, x: acc + zero_if_null(x)
    )


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def amount_or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0 and cast to ``AMOUNT_TYPE``, the type used in reports."""
    return zero_if_null(value).cast(AMOUNT_TYPE)


def sum_amount(value: ColumnOrName) -> Column:
    """Return the exact sum of a group's non-null amounts, or 0 if there are none."""
    return amount_or_zero(F.sum(value))


def sum_count(value: ColumnOrName) -> Column:
    """Return the sum of a group's non-null counts, or 0 if there are none."""
    return zero_if_null(F.sum(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles without rounding. Return null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
