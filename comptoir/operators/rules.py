"""Named validation rules. A rule is a condition that valid rows satisfy; a null result fails."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comptoir.functions import ColumnOrName

Rules = Mapping[str, Column]


def broken_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row fails, or null for a valid row."""
    names = (
        F.when(condition, None).otherwise(name) for name, condition in rules.items()
    )
    return F.nullif(F.concat_ws(",", *names), F.lit(""))


def find_violations(df: DataFrame, id_col: ColumnOrName, rules: Rules) -> DataFrame:
    """Return one row per input row and failed rule, with its id and ``rule_name``."""
    validated = df.select(id_col, broken_rules(rules).alias("rule_name"))
    return validated.withColumn("rule_name", F.explode(F.split("rule_name", ",")))


def failure_counts(df: DataFrame, rules: Rules) -> DataFrame:
    """Count the rows ``checked`` and the ``failures`` for each ``rule_name`` in a single pass."""
    row_count = F.count("*")
    failures = (
        (row_count - F.count_if(rule)).alias(name) for name, rule in rules.items()
    )
    totals = df.agg(row_count.alias("checked"), *failures)
    return totals.unpivot("checked", list(rules), "rule_name", "failures").select(
        "rule_name", "checked", "failures"
    )
