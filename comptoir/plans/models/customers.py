"""Customer models: segmentation and repeat-purchase prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null
from comptoir.domain.values import PERIOD_END, SEED
from comptoir.functions.times import day_of, timestamp_ntz_literal
from comptoir.plans.customers.profiles import compute_rfm_metrics
from comptoir.sources.scratch import materialize, materialize_with_metrics
from comptoir.sources.tables import from_rows, read_table

REPEAT_HORIZON = timedelta(weeks=4)
REPEAT_CUTOFF = PERIOD_END + timedelta(days=1) - REPEAT_HORIZON


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int, seed: int
) -> DataFrame:
    """Cluster buyers by k-means on standardised log sales, log spend and recency.

    Segments are numbered from 0 in ascending order of centroid spend.
    """
    features = {
        "log_spend": F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0))),
        "log_sales": F.log1p("sales"),
        "recency": F.col("recency_days").cast("double"),
    }
    buyers, stats = materialize_with_metrics(
        compute_rfm_metrics(sales, as_of).select(
            "client_id", "sales", "spend", "recency_days"
        ),
        buyers=F.count("*"),
        **{f"{name}_mean": F.avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": F.stddev_pop(feature)
            for name, feature in features.items()
        },
    )
    if not stats["buyers"]:
        return buyers.withColumn("segment", F.lit(0))

    scaled_features = (
        (feature - stats[f"{name}_mean"]) / (stats[f"{name}_spread"] or 1.0)
        for name, feature in features.items()
    )
    vectorized = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, tol=1e-2).fit(vectorized)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(vectorized).select(*buyers.columns, segment)


def _purchase_histories(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return frequency, recency and a repeat-purchase label for each buyer before ``cutoff``."""
    purchase_time = F.col("date_achat")
    is_before_cutoff = purchase_time < timestamp_ntz_literal(cutoff)
    return (
        sales.where(purchase_time < timestamp_ntz_literal(cutoff + REPEAT_HORIZON))
        .groupBy("client_id")
        .agg(
            F.count_if(is_before_cutoff).alias("prior_sales"),
            F.datediff(
                F.lit(cutoff), day_of(F.max(F.when(is_before_cutoff, purchase_time)))
            ).alias("idle_days"),
            F.bool_or(~is_before_cutoff).alias("bought"),
        )
        .where(F.col("prior_sales") > 0)
    )


def _purchase_rate_features(observed_days: float) -> list[Column]:
    """Return the log-scaled daily purchase rate and expected purchases since the last one.

    Both are normalised by history length, so a model trained on a short history generalises to a
    longer one.
    """
    rate = F.col("prior_sales") / max(observed_days, 1)
    return [F.log(rate), F.log1p(rate * F.col("idle_days"))]


def repeat_probabilities(sales: DataFrame, cutoff: date) -> DataFrame:
    """Predict each customer's probability of buying within four weeks of ``cutoff``.

    The result includes the actual outcome. A logistic regression is trained on a cutoff four weeks
    earlier, so its labels are known by ``cutoff``. Customers with identical histories are
    aggregated, so training iterates over a small table of weighted samples.
    """
    sales = filter_not_null(sales, "client_id")
    # Use a high percentile of sale age as the history length, to be robust to a few bad dates.
    age_days = F.datediff(F.lit(cutoff), day_of("date_achat"))
    observed_days = (
        sales.where(age_days > 0).agg(F.percentile(age_days, 0.999)).first()[0] or 0
    )

    training_histories = _purchase_histories(sales, cutoff - REPEAT_HORIZON)
    samples = training_histories.groupBy("prior_sales", "idle_days", "bought").count()
    # Add one sample per class, as in Laplace smoothing, so the model can always be fitted.
    prior = from_rows(
        sales.sparkSession, [(1, 1, True, 1), (1, 1, False, 1)], samples.schema.toDDL()
    )
    training = materialize(samples.unionByName(prior)).select(
        array_to_vector(
            F.array(*_purchase_rate_features(observed_days - REPEAT_HORIZON.days))
        ).alias("features"),
        F.col("bought").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3).fit(training)

    terms = zip(model.coefficients, _purchase_rate_features(observed_days), strict=True)
    log_odds = sum(
        (float(weight) * feature for weight, feature in terms), F.lit(model.intercept)
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return _purchase_histories(sales, cutoff).select(
        "client_id", "prior_sales", probability, "bought"
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = PERIOD_END,
    segments: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend (RFM), into five segments by default."""
    return segment_customers(
        read_table(spark, data_dir, "vente"), as_of, segments, seed
    )


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: date = REPEAT_CUTOFF
) -> DataFrame:
    """Predict which customers will buy again within four weeks, to identify churn risk."""
    return repeat_probabilities(read_table(spark, data_dir, "vente"), cutoff)
