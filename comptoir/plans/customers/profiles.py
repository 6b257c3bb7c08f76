"""Customer demographics and purchasing behaviour.

The walk-in card is a hot key with a large share of all sales, so these reports avoid shuffling
all of a customer's sales to a single task.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null, explode_sale_lines
from comptoir.domain.values import PERIOD_END
from comptoir.functions.amounts import (
    AMOUNT_TYPE,
    amount_or_zero,
    zero_if_null,
    safe_divide,
    sum_amount,
)
from comptoir.functions.times import (
    age_in_years,
    day_of,
    month_of,
    on_or_before,
    seconds_between,
)
from comptoir.operators.ordered import (
    with_preceding_aggregates,
    median_per_key,
    quantile_boundaries,
)
from comptoir.operators.ranking import mode_per_key
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import read_table, read_tables

SCORE_LEVELS = 5


def customers_by_age_and_sex(customers: DataFrame, as_of: date) -> DataFrame:
    """Count customers by age decade and sex. A null or future birth date gives a null decade."""
    age = age_in_years("date_naissance", as_of)
    decade = F.when(age >= 0, age - age % 10).alias("age_decade")
    return customers.groupBy(decade, "sexe").agg(F.count("*").alias("customers"))


def _median_purchase_intervals(sales: DataFrame) -> DataFrame:
    sale_times = materialize(sales.select("client_id", "date_achat", "sale_id"))
    order_by = ["date_achat", "sale_id"]
    lagged = with_preceding_aggregates(
        sale_times, ["client_id"], order_by, latest={"previous": "date_achat"}
    )
    gaps = filter_not_null(lagged, "previous").select(
        "client_id", "sale_id", seconds_between("previous", "date_achat").alias("gap")
    )
    return median_per_key(materialize(gaps), ["client_id"], "gap", "sale_id")


def summarise_customers(
    customers: DataFrame, sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate dated sales into one row per customer, including customers with no sales."""
    sales = filter_not_null(sales, "client_id", "date_achat")
    by_store = sales.groupBy("client_id", "magasin_id").agg(
        F.count("*").alias("visits"),
        sum_amount("montant_total").alias("spend"),
        F.min("date_achat").alias("first_sale"),
        F.max("date_achat").alias("last_sale"),
    )
    store_sort_key = F.when(
        F.isnotnull("magasin_id"), F.struct(-F.col("visits"), "magasin_id")
    )
    totals = by_store.groupBy("client_id").agg(
        F.sum("visits").alias("sales"),
        sum_amount("spend").alias("spend"),
        F.min("first_sale").alias("first_sale"),
        F.max("last_sale").alias("last_sale"),
        F.min_by("magasin_id", store_sort_key).alias("magasin_id"),
    )
    sale_lines = skew_join(
        explode_sale_lines(sales, "produit_id"),
        products.select("produit_id", "categorie"),
        "produit_id",
        spread_by="sale_id",
        how="inner",
    )
    return (
        customers.select("client_id")
        .join(totals, "client_id", "left")
        .join(_median_purchase_intervals(sales), "client_id", "left")
        .join(mode_per_key(sale_lines, ["client_id"], "categorie"), "client_id", "left")
        .select(
            "client_id",
            zero_if_null("sales").alias("sales"),
            amount_or_zero("spend").alias("spend"),
            "first_sale",
            "last_sale",
            F.col("median").alias("median_gap_seconds"),
            F.col("magasin_id").alias("usual_store"),
            F.col("categorie").alias("favourite_category"),
        )
    )


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's days since last sale, sale count and spend at the end of ``as_of``."""
    sales_to_date = filter_not_null(sales, "client_id").where(
        on_or_before("date_achat", as_of)
    )
    next_day = F.lit(as_of + timedelta(days=1))
    return sales_to_date.groupBy("client_id").agg(
        F.datediff(next_day, day_of(F.max("date_achat"))).alias("recency_days"),
        F.count("*").alias("sales"),
        sum_amount("montant_total").alias("spend"),
    )


def rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 per RFM metric by the fraction of buyers ranked strictly lower.

    A score is one plus the number of quintile boundaries the value exceeds. The twelve boundaries
    are computed exactly and applied as literals, which avoids ranking or joining the buyers.
    """
    buyers = materialize(compute_rfm_metrics(sales, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("sales"),
        "m_score": F.col("spend"),
    }
    values = buyers.select(
        *(expr.cast(AMOUNT_TYPE).alias(name) for name, expr in metrics.items())
    )
    counts = (
        values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    boundaries = quantile_boundaries(
        materialize(counts), "score", "merit", SCORE_LEVELS
    )
    return buyers.withColumns(
        {
            name: sum(
                ((expr > bound).cast("int") for bound in boundaries.get(name, [])),
                F.lit(1),
            )
            for name, expr in metrics.items()
        }
    )


def cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute retention and revenue by cohort and months since sign-up, ignoring earlier sales."""
    members = filter_not_null(customers, "date_inscription").select(
        "client_id", "date_inscription"
    )
    cohort = month_of("date_inscription")
    sizes = members.groupBy(cohort.alias("cohort_month")).agg(
        F.count("*").alias("cohort_size")
    )
    member_sales = skew_join(
        filter_not_null(sales, "client_id"),
        members,
        "client_id",
        spread_by="sale_id",
        how="inner",
    ).where(F.col("date_achat") >= F.col("date_inscription"))

    def to_month_index(time_col: str) -> Column:
        return F.year(day_of(time_col)) * 12 + F.month(day_of(time_col))

    months_since = to_month_index("date_achat") - to_month_index("date_inscription")
    activity = member_sales.groupBy(
        cohort.alias("cohort_month"), months_since.alias("months_since")
    ).agg(
        F.count_distinct("client_id").alias("buyers"),
        sum_amount("montant_total").alias("revenue"),
    )
    return activity.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "buyers",
        safe_divide("buyers", "cohort_size").alias("retention"),
        "revenue",
    )


def customer_profile(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Count customers per age decade and sex as of a date."""
    return customers_by_age_and_sex(read_table(spark, data_dir, "client"), as_of)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's sales, spend, purchase interval, top store and top category."""
    return summarise_customers(
        *read_tables(spark, data_dir, "client", "vente", "produit")
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: date = PERIOD_END
) -> DataFrame:
    """Score every buying customer from 1 to 5 on recency, frequency and spend."""
    return rfm_scores(read_table(spark, data_dir, "vente"), as_of)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of each monthly sign-up cohort that buys in each subsequent month."""
    return cohort_retention(*read_tables(spark, data_dir, "client", "vente"))
