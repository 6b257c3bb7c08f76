"""Expressions that format free text as display labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName, as_column


def _null_if_blank(text: ColumnOrName) -> Column:
    return F.when(F.trim(text) != "", as_column(text))


def capitalise(text: ColumnOrName) -> Column:
    """Uppercase the first character of a string and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def product_label(name: ColumnOrName) -> Column:
    """Capitalise each word and remove extra spaces. Hyphens and apostrophes do not split words."""
    words = F.array_remove(F.split(_null_if_blank(name), " "), "")
    return F.array_join(F.transform(words, capitalise), " ")


def store_label(town: ColumnOrName, prefix: str = "Magasin ") -> Column:
    """Build a store label from the town name, capitalising only its first character."""
    return F.concat(F.lit(prefix), capitalise(_null_if_blank(town)))


def aisle_label(place: ColumnOrName, prefix: str = "Rayon ") -> Column:
    """Build an aisle label from the first number in ``place``, stripping leading zeros."""
    return F.concat(
        F.lit(prefix), _null_if_blank(F.regexp_extract(place, "0*([0-9]+)", 1))
    )
