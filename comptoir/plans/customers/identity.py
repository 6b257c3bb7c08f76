"""Identity resolution: clustering customer records that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.events import filter_not_null
from comptoir.operators.components import with_components
from comptoir.operators.skew import skew_join
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import read_table


def build_identity_links(customers: DataFrame) -> DataFrame:
    """Link records that share an e-mail, or a name and birth date, ignoring case and padding.

    Each record is linked only to the smallest id with the same match key. This gives the same
    components as linking every pair, with one edge per record however common the key is.
    """
    email, surname, first_name = (
        F.lower(F.trim(name)) for name in ("email", "nom", "prenom")
    )
    birth_date = F.col("date_naissance").cast("string")
    has_name_and_birth_date = (
        (surname != "") & (first_name != "") & birth_date.isNotNull()
    )
    keys = F.array(
        F.when(email.contains("@"), F.array(email)),
        F.when(has_name_and_birth_date, F.array(surname, first_name, birth_date)),
    )
    match_keys = filter_not_null(
        customers.select("client_id", F.explode(keys).alias("trait")), "trait"
    )
    shared_keys = (
        match_keys.groupBy("trait")
        .agg(F.min("client_id").alias("first_id"), F.count("*").alias("records"))
        .where("records > 1")
    )
    edges = skew_join(
        match_keys,
        materialize(shared_keys),
        "trait",
        spread_by="client_id",
        how="inner",
    )
    return edges.select(F.col("client_id").alias("a"), F.col("first_id").alias("b"))


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Assign each record to its connected component, using the smallest id as the cluster id."""
    customer_ids = customers.select("client_id")
    clustered = with_components(
        customer_ids, "client_id", build_identity_links(customers)
    )
    return clustered.toDF("client_id", "cluster_id", "cluster_size")


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer records transitively by shared e-mail or shared name and birth date."""
    return resolve_identities(read_table(spark, data_dir, "client"))
