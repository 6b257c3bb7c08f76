"""Score how anomalous each sale is for its customer, for fraud review.

The score is the sum of per-feature surprisals, in nats. Each sale is compared with a leave-one-out
baseline of the customer's sales, so an outlier cannot mask itself. The baseline is smoothed with a
global (chain-wide) prior, which dominates for customers with few sales.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.domain.events import explode_sale_lines
from comptoir.functions.amounts import basket_units, zero_if_null
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import materialize, materialize_with_metrics
from comptoir.sources.tables import read_tables

NUMERIC_FEATURES = ("amount", "basket")
CATEGORICAL_FEATURES = ("hour", "store", "payment")
HOURS_PER_BAND = 3
# Weight of the global prior, as a pseudo-count of the customer's own sales.
PRIOR_SALES = 5
MIN_VARIANCE = 0.01
# A mispriced line, or a card that is unknown or not yet issued, is scored as a 1-in-100 event.
SURPRISAL_THRESHOLD = math.log(100)


def _signed_log(value: Column) -> Column:
    return F.signum(value) * F.log1p(F.abs(value))


def _customer_baselines(features: DataFrame, sale_count: int) -> DataFrame:
    """Compute customer totals and global frequencies per customer and categorical combination.

    Sales are pre-aggregated to these combinations, so each customer's window partition stays small
    and each sale needs only a single lookup.
    """
    moments = {}
    for name in NUMERIC_FEATURES:
        moments |= {
            f"{name}_count": F.count(name),
            f"{name}_sum": F.sum(name),
            f"{name}_squares": F.sum(F.col(name) ** 2),
        }
    baselines = combinations = materialize(
        features.groupBy("client_id", *CATEGORICAL_FEATURES).agg(
            F.count("*").alias("sales"),
            *(total.alias(name) for name, total in moments.items()),
        )
    )
    for name in CATEGORICAL_FEATURES:
        share = (F.sum("sales") / sale_count).alias(f"{name}_share")
        baselines = skew_join(
            baselines,
            combinations.groupBy(name).agg(share),
            name,
            spread_by="client_id",
            sample_from=combinations,
        )

    def sum_per_customer(column: str, *partition_columns: str) -> Column:
        return F.sum(column).over(Window.partitionBy("client_id", *partition_columns))

    totals = {name: sum_per_customer(name) for name in ("sales", *moments)}
    value_counts = {
        f"{name}_sales": sum_per_customer("sales", name)
        for name in CATEGORICAL_FEATURES
    }
    keyed = baselines.withColumns(totals | value_counts).withColumn(
        "habit", F.struct("client_id", *CATEGORICAL_FEATURES)
    )
    return materialize(keyed.drop("client_id", *CATEGORICAL_FEATURES))


def _leave_one_out(total_column: str, contribution: Column | int) -> Column:
    """Return the customer's total excluding this sale, or 0 if the sale has no customer."""
    return F.when(
        F.col("client_id").isNotNull(), F.col(total_column) - contribution
    ).otherwise(0)


def _numeric_surprisal(name: str, global_mean: float, global_variance: float) -> Column:
    value = F.col(name)
    weight = _leave_one_out(f"{name}_count", 1) + PRIOR_SALES
    mean = (_leave_one_out(f"{name}_sum", value) + PRIOR_SALES * global_mean) / weight
    global_mean_square = global_variance + global_mean**2
    mean_square = (
        _leave_one_out(f"{name}_squares", value**2) + PRIOR_SALES * global_mean_square
    ) / weight
    return zero_if_null(
        (value - mean) ** 2
        / (2 * F.greatest(mean_square - mean**2, F.lit(MIN_VARIANCE)))
    )


def _categorical_surprisal(name: str) -> Column:
    smoothed_count = _leave_one_out(f"{name}_sales", 1) + PRIOR_SALES * F.col(
        f"{name}_share"
    )
    return F.log((_leave_one_out("sales", 1) + PRIOR_SALES) / smoothed_count)


def _mispriced_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    prices = products.where(F.col("prix") > 0).select("produit_id", "prix")
    lines = explode_sale_lines(sales, "produit_id", "prix_unitaire")
    unit_price = F.col("prix_unitaire")
    list_price = F.col("prix")
    return (
        skew_join(lines, prices, "produit_id", spread_by="sale_id", how="inner")
        .where((unit_price * 2 < list_price) | (unit_price > list_price * 2))
        .select("sale_id", F.lit(True).alias("mispriced"))
        .distinct()
    )


def score_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per sale with its ``score``, per-feature surprisals and ``main_reason``."""
    features, global_stats = materialize_with_metrics(
        sales.select(
            "sale_id",
            "client_id",
            "date_achat",
            _signed_log(F.col("montant_total").cast("double")).alias("amount"),
            _signed_log(basket_units()).alias("basket"),
            # Hashing maps null to a value of its own, so joins on these features are null-safe.
            F.xxhash64(F.floor(F.hour("date_achat") / HOURS_PER_BAND)).alias("hour"),
            F.xxhash64("magasin_id").alias("store"),
            F.xxhash64("mode_paiement").alias("payment"),
        ),
        sales=F.greatest(F.count("*"), F.lit(1)),
        **{f"{name}_mean": zero_if_null(F.avg(name)) for name in NUMERIC_FEATURES},
        **{
            f"{name}_variance": zero_if_null(F.var_pop(name))
            for name in NUMERIC_FEATURES
        },
    )
    keyed = features.withColumn("habit", F.struct("client_id", *CATEGORICAL_FEATURES))
    cards = customers.select(
        "client_id", F.lit(True).alias("known"), "date_inscription"
    )
    enriched = skew_join(
        keyed,
        _customer_baselines(features, global_stats["sales"]),
        "habit",
        spread_by="sale_id",
    )
    enriched = skew_join(
        enriched, cards, "client_id", spread_by="sale_id", sample_from=features
    )

    is_invalid_card = F.isnull("known") | (
        F.col("date_achat") < F.col("date_inscription")
    )
    surprisals = {
        **{
            n: _numeric_surprisal(
                n, global_stats[f"{n}_mean"], global_stats[f"{n}_variance"]
            )
            for n in NUMERIC_FEATURES
        },
        **{name: _categorical_surprisal(name) for name in CATEGORICAL_FEATURES},
        "price": zero_if_null(F.when(F.col("mispriced"), SURPRISAL_THRESHOLD)),
        "card": zero_if_null(
            F.when(
                F.col("client_id").isNotNull() & is_invalid_card, SURPRISAL_THRESHOLD
            )
        ),
    }
    score_terms = {name: F.col(f"{name}_surprise") for name in surprisals}
    largest_term = F.greatest(
        *(
            F.struct(term.alias("nats"), F.lit(name).alias("name"))
            for name, term in score_terms.items()
        )
    )
    return (
        enriched.join(_mispriced_sales(sales, products), "sale_id", "left")
        .withColumns(
            {f"{name}_surprise": surprisal for name, surprisal in surprisals.items()}
        )
        .select(
            "sale_id",
            "client_id",
            sum(score_terms.values()).alias("score"),
            largest_term["name"].alias("main_reason"),
            *score_terms.values(),
        )
    )


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale by how unusual its amount, basket, hour, store and payment are."""
    return score_sales(*read_tables(spark, data_dir, "vente", "client", "produit"))
