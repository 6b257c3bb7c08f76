"""Contact delivery to a database and the message bus, and surrogate keys for new customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.domain.messages import CONTACT_SCHEMA, CONTACT_TOPIC, encode_contacts
from comptoir.functions.amounts import zero_if_null
from comptoir.functions.dict_text import to_dict_text
from comptoir.operators.ordered import with_row_number
from comptoir.sources.bus import Bus, create_temporary_bus
from comptoir.sources.database import Database, scratch_database
from comptoir.sources.scratch import materialize
from comptoir.sources.tables import SCHEMAS, read_table, read_tables

CONTACT_TABLE = "clients"


def deliver_contacts(contacts: DataFrame, database: Database, bus: Bus) -> int:
    """Append contacts to the contact table, then publish them; return the number published.

    Rows are not cleaned, and a rerun delivers duplicates. If publishing fails,
    :class:`~comptoir.sources.bus.PublishError` is raised and the append is not rolled back.
    """
    database.append(CONTACT_TABLE, contacts)
    return bus.publish(encode_contacts(contacts))


def _count_published_messages(bus: Bus) -> DataFrame:
    message = F.col("msg_value").cast("string").alias("message")
    return (
        bus.read(CONTACT_TOPIC).groupBy(message).agg(F.count("*").alias("topic_copies"))
    )


def reconcile_contacts(database: Database, bus: Bus) -> DataFrame:
    """Return each distinct stored contact, its message, and its counts in the table and topic."""
    stored = database.read(CONTACT_TABLE, SCHEMAS["contact"])
    row_counts = stored.groupBy(*stored.columns).agg(F.count("*").alias("table_copies"))
    return (
        row_counts.withColumn("message", to_dict_text(CONTACT_SCHEMA))
        .join(_count_published_messages(bus), "message", "left")
        .withColumn("topic_copies", zero_if_null("topic_copies"))
    )


def assign_customer_ids(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign sequential ids, starting after the current maximum, to contacts that have none.

    Contacts are ordered by e-mail, then name, nulls last, so the ids do not depend on row order.
    """
    has_details = F.coalesce("email", "name").isNotNull()
    new_contacts = (
        contacts.where(F.col("client_id").isNull() & has_details)
        .select("email", "name")
        .distinct()
    )
    order_by = [F.isnull("email"), "email", F.isnull("name"), "name"]
    first_id = customers.select(zero_if_null(F.max("client_id")) + 1).scalar()
    numbered = with_row_number(
        materialize(new_contacts), order_by, "client_id", start=first_id
    )
    return numbered.select("client_id", "email", "name")


def write_publish_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the contacts to a database table, publish them as dict text and reconcile the two."""
    bus = create_temporary_bus(spark)
    with scratch_database(spark) as database:
        deliver_contacts(read_table(spark, data_dir, "contact"), database, bus)
        return materialize(reconcile_contacts(database, bus))


def append_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the contacts to a database table that does not exist yet and return its rows."""
    with scratch_database(spark) as database:
        database.append(CONTACT_TABLE, read_table(spark, data_dir, "contact"))
        return materialize(database.read(CONTACT_TABLE, SCHEMAS["contact"]))


def publish_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every contact as dict text and count the occurrences of each message in the topic."""
    bus = create_temporary_bus(spark)
    bus.publish(encode_contacts(read_table(spark, data_dir, "contact")))
    return _count_published_messages(bus)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new customers consecutive surrogate keys, starting after the current maximum."""
    return assign_customer_ids(*read_tables(spark, data_dir, "contact", "client"))
