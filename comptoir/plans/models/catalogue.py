"""Product models: category classification and price elasticity."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import explode_sale_lines
from comptoir.domain.values import CATEGORIES
from comptoir.operators.skew import skew_join
from comptoir.sources.tables import read_table, read_tables

# One in this many labelled products is held out of training to evaluate the model.
HOLD_OUT_EVERY = 5
# Number of hashed features. Hashing avoids building a vocabulary and bounds the model size.
WORD_FEATURES = 2**18
# Additive smoothing: total pseudo-count per category, spread evenly over the features.
PRIOR_WORDS = 200


def _feature_tokens() -> Column:
    """Return the distinct tokens of a product's name, plus a token for its price bucket."""
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("nom", F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
    price_bucket = F.coalesce(F.floor(2 * F.log("prix")).cast("string"), F.lit("none"))
    return F.array_append(
        F.array_distinct(tokens), F.concat(F.lit("price:"), price_bucket)
    )


def predict_categories(
    products: DataFrame, num_features: int = WORD_FEATURES
) -> DataFrame:
    """Predict every product's category from its name and price, using naive Bayes.

    ``split`` is ``fill`` where the category is missing or unknown, ``test`` for the held-out
    products and ``train`` for the training set.
    """
    is_labelled = F.col("categorie").isin(*CATEGORIES)
    is_held_out = F.col("produit_id") % HOLD_OUT_EVERY == 0
    split = (
        F.when(is_labelled & is_held_out, "test")
        .when(is_labelled, "train")
        .otherwise("fill")
    )
    tokenized = products.select(
        "produit_id",
        "categorie",
        split.alias("split"),
        _feature_tokens().alias("clues"),
    )
    training = tokenized.where(F.col("split") == "train")
    class_counts = dict(training.groupBy("categorie").count().collect())
    classes = [category for category in CATEGORIES if category in class_counts]
    if not classes:
        return tokenized.drop("clues").withColumn(
            "predicted_category", F.lit(CATEGORIES[0])
        )

    hashing_tf = HashingTF(
        inputCol="clues", outputCol="features", numFeatures=num_features
    )
    label = F.array_position(F.lit(classes), F.col("categorie")) - 1
    classifier = NaiveBayes(smoothing=PRIOR_WORDS / num_features)
    model = classifier.fit(hashing_tf.transform(training.withColumn("label", label)))
    predicted = F.lit(classes)[F.col("prediction").cast("int")].alias(
        "predicted_category"
    )
    scored = model.transform(hashing_tf.transform(tokenized))
    return scored.select("produit_id", "categorie", "split", predicted)


def estimate_price_elasticities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Regress log quantity on log(unit price / list price) per category, by least squares.

    Lines charged under half or over twice the list price are treated as errors rather than
    promotions, and are excluded.
    """
    valid_products = products.where(
        (F.col("prix") > 0) & F.col("categorie").isin(*CATEGORIES)
    )
    unit_price = F.col("prix_unitaire")
    list_price = F.col("prix")
    lines = skew_join(
        explode_sale_lines(sales).where(F.col("quantite") > 0),
        valid_products.select("produit_id", "categorie", "prix"),
        "produit_id",
        spread_by="sale_id",
        how="inner",
    ).where((unit_price * 2 >= list_price) & (unit_price <= list_price * 2))

    # Whole cents are exact as doubles, so equal ratios give exactly equal values of x.
    x = F.log((unit_price * 100).cast("double") / (list_price * 100).cast("double"))
    points = lines.select("categorie", x.alias("x"), F.log("quantite").alias("y"))
    has_price_variation = F.min("x") < F.max("x")
    return points.groupBy("categorie").agg(
        F.count("*").alias("observations"),
        F.when(has_price_variation, F.regr_slope("y", "x")).alias("elasticity"),
        F.when(has_price_variation, F.regr_intercept("y", "x")).alias("intercept"),
    )


def product_category_fill(
    spark: SparkSession, data_dir: str, features: int = WORD_FEATURES
) -> DataFrame:
    """Predict product categories from name and price, to impute missing and unknown ones."""
    return predict_categories(read_table(spark, data_dir, "produit"), features)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return estimate_price_elasticities(
        *read_tables(spark, data_dir, "vente", "produit")
    )
