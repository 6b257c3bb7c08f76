"""Reports on validation rule violations in stored data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain import rules
from comptoir.domain.values import PERIOD_END
from comptoir.functions.amounts import safe_divide
from comptoir.operators.combine import union_tagged
from comptoir.operators.rules import failure_counts, find_violations
from comptoir.sources.tables import read_table, read_tables


def reading_violations(readings: DataFrame, head_counts: DataFrame) -> DataFrame:
    """Return the rule violations in the stock and footfall feeds.

    Deduplication runs after validation, so only the few invalid readings are shuffled.
    """
    violations = {
        "releve_stock": find_violations(readings, "reading_id", rules.stock_rules()),
        "frequentation": find_violations(
            head_counts, "reading_id", rules.footfall_rules()
        ),
    }
    return union_tagged("table_name", violations).distinct()


def dimension_violations(
    products: DataFrame, customers: DataFrame, sensors: DataFrame, as_of: date
) -> DataFrame:
    """Return the violations in the three dimension tables that have rules, as of a given date."""
    checks = {
        "produit": (products, rules.product_rules()),
        "client": (customers, rules.customer_rules(as_of) | rules.signup_rules(as_of)),
        "capteur": (sensors, rules.sensor_rules()),
    }
    violations = {
        name: find_violations(df, F.col(f"{name}_id").alias("row_id"), table_rules)
        for name, (df, table_rules) in checks.items()
    }
    return union_tagged("table_name", violations)


def failure_rates(
    sales: DataFrame, readings: DataFrame, head_counts: DataFrame
) -> DataFrame:
    """Compute the count and share of distinct events that fail each rule, per feed."""
    failures = {
        "vente": failure_counts(sales, rules.sale_rules()),
        "releve_stock": failure_counts(readings.distinct(), rules.stock_rules()),
        "frequentation": failure_counts(head_counts.distinct(), rules.footfall_rules()),
    }
    return union_tagged("table_name", failures).withColumn(
        "share", safe_divide("failures", "checked")
    )


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ingested sales against the sale message rules and list every violation."""
    return find_violations(
        read_table(spark, data_dir, "vente"), "sale_id", rules.sale_rules()
    )


def validate_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every rule violation for each stock reading and head count."""
    return reading_violations(
        *read_tables(spark, data_dir, "releve_stock", "frequentation")
    )


def validate_dimensions(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """List the products, customers and sensors whose values violate domain constraints."""
    tables = read_tables(spark, data_dir, "produit", "client", "capteur")
    return dimension_violations(*tables, as_of)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-rule failure rates for the three event feeds, including rules with no failures."""
    return failure_rates(
        *read_tables(spark, data_dir, "vente", "releve_stock", "frequentation")
    )
