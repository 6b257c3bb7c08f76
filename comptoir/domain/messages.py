"""Message schemas, serialization and deserialization for the four topics.

Decoding never raises on a malformed message. It adds the payload fields to the envelope, plus a
``reason`` column that is null on success. On failure, ``reason`` holds the error code and all
payload fields are null.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from comptoir.functions.dict_text import to_dict_text, parse_dict_text
from comptoir.functions.json_text import (
    matches_declared_types,
    to_json_bytes,
    message_key,
    parse_json_object,
    try_decode_utf8,
)
from comptoir.functions.times import epoch_seconds, iso_text, parse_iso
from comptoir.operators.columns import with_column_barrier


def _payload_encoding_error() -> Column:
    is_empty = F.col("msg_value").isNull() | (F.length("msg_value") == 0)
    return F.when(is_empty, "empty").when(
        try_decode_utf8("msg_value").isNull(), "not_utf8"
    )


@dataclass(frozen=True)
class JsonTopic:
    """Schema and serialization settings for a topic of JSON events.

    Event time is stored as the string ``time_field`` in the payload and as the timestamp
    ``time_column`` in a decoded row. ``key`` is the field used as the message key, if any.
    """

    name: str
    schema: StructType
    time_field: str
    time_column: str
    sender: str
    type_tag: str | None = None
    key: str | None = None

    @property
    def row_schema(self) -> StructType:
        """The payload schema with the event time string replaced by a timestamp column."""
        ts_field = StructField(self.time_column, TimestampNTZType())
        return StructType(
            [ts_field if f.name == self.time_field else f for f in self.schema]
        )

    def tag_rule(self) -> dict[str, Column]:
        """Return the validation rule that checks an event's type against this topic's type tag."""
        return {"type": F.col("type") == self.type_tag}

    def stamp(self, events: DataFrame) -> DataFrame:
        """Add producer metadata and the topic's type tag, if any, to each event."""
        metadata = F.struct(
            F.lit(self.sender).alias("source"),
            epoch_seconds(self.time_column).alias("timestamp"),
        )
        tag = {"type": F.lit(self.type_tag)} if self.type_tag else {}
        return events.withColumns({**tag, "metadata": metadata})

    def encode(
        self, events: DataFrame, id_column: str, producer: str = ""
    ) -> DataFrame:
        """Serialize events from :meth:`stamp` into envelopes, with ``id_column`` as message ID."""
        fields = (
            iso_text(self.time_column).alias(name) if name == self.time_field else name
            for name in self.schema.names
        )
        return events.select(
            F.lit(producer).alias("producer"),
            F.col(id_column).alias("message_id"),
            F.lit(self.name).alias("topic"),
            message_key(self.key or F.lit(None)).alias("msg_key"),
            to_json_bytes(F.struct(*fields)).alias("msg_value"),
        )

    def unpack(self, messages: DataFrame) -> DataFrame:
        """Add payload fields as columns without validation. Use only on messages we produced."""
        payload = F.from_json(F.col("msg_value").cast("string"), self.schema)
        return messages.select("*", F.inline(F.array(payload)))

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decode this topic's messages with strict validation. See :func:`decode_topics`."""
        return decode_topics(messages, [self])


def decode_topics(messages: DataFrame, topics: Sequence[JsonTopic]) -> DataFrame:
    """Decode messages from the given topics in one pass. Fields specific to other topics are null.

    A message is valid if it is exactly one UTF-8 JSON object, each schema field is absent, null or
    of the declared type, and its event time is a valid ISO timestamp.
    """
    df = messages.where(F.col("topic").isin([topic.name for topic in topics]))
    reason = _payload_encoding_error()
    fields = defaultdict(list)
    for index, topic in enumerate(topics):
        in_topic = F.col("topic") == topic.name
        temp_columns = [f"_{step}{index}" for step in ("parsed", "typed", "time")]
        parsed, typed, ts = map(F.col, temp_columns)
        text = F.when(in_topic, try_decode_utf8("msg_value"))
        df = with_column_barrier(
            df, temp_columns[0], parse_json_object(text, topic.schema)
        )
        df = df.withColumn(temp_columns[1], parsed.try_cast(topic.schema))
        df = df.withColumn(temp_columns[2], parse_iso(typed[topic.time_field]))
        malformed = parsed.isNull() | ~matches_declared_types(
            parsed, typed, topic.schema
        )
        reason = reason.when(in_topic & malformed, "malformed").when(
            in_topic & ts.isNull(), "bad_time"
        )
        for name in topic.row_schema.names:
            fields[name].append(ts if name == topic.time_column else typed[name])
    is_valid = F.isnull("reason")
    return with_column_barrier(df, "reason", reason).select(
        *messages.columns,
        "reason",
        *(
            F.when(is_valid, F.coalesce(*values)).alias(name)
            for name, values in fields.items()
        ),
    )


# Topic names, payload fields, senders and type tags, as they appear on the bus.
_METADATA = StructType().add("source", "string").add("timestamp", DecimalType(16, 6))
_LINE = (
    StructType()
    .add("produit_id", "long")
    .add("quantite", "integer")
    .add("prix_unitaire", DecimalType(12, 2))
)
SALES = JsonTopic(
    name="transactions",
    schema=StructType()
    .add("client_id", "long")
    .add("magasin_id", "long")
    .add("date_achat", "string")
    .add("montant_total", DecimalType(18, 2))
    .add("mode_paiement", "string")
    .add("details", ArrayType(_LINE))
    .add("metadata", _METADATA),
    time_field="date_achat",
    time_column="date_achat",
    sender="transaction-generator",
    key="client_id",
)
STOCK = JsonTopic(
    name="stock-events",
    schema=StructType()
    .add("type", "string")
    .add("capteur_id", "long")
    .add("produit_id", "long")
    .add("magasin_id", "long")
    .add("niveau_stock", "integer")
    .add("timestamp", "string")
    .add("metadata", _METADATA),
    time_field="timestamp",
    time_column="event_time",
    sender="stock-sensor",
    type_tag="stock_update",
)
FOOTFALL = JsonTopic(
    name="frequentation-events",
    schema=StructType()
    .add("type", "string")
    .add("camera_id", "long")
    .add("nombre_clients", "integer")
    .add("timestamp", "string")
    .add("metadata", _METADATA),
    time_field="timestamp",
    time_column="event_time",
    sender="camera-sensor",
    type_tag="frequentation",
)
CONTACT_TOPIC = "client-topic"
CONTACT_SCHEMA = (
    StructType().add("client_id", "long").add("email", "string").add("name", "string")
)

JSON_TOPICS = (SALES, STOCK, FOOTFALL)
TOPIC_NAMES = (*(topic.name for topic in JSON_TOPICS), CONTACT_TOPIC)


def encode_rows(df: DataFrame, topic: str, as_dict_text: bool = False) -> DataFrame:
    """Serialize rows as JSON or dict literals in unkeyed envelopes. The bus assigns message IDs."""
    payload = (
        to_dict_text(df.schema)
        if as_dict_text
        else to_json_bytes(F.struct(*df.columns))
    )
    return df.select(
        F.lit(None).cast("long").alias("message_id"),
        F.lit(topic).alias("topic"),
        message_key(F.lit(None)).alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def encode_contacts(contacts: DataFrame) -> DataFrame:
    """Serialize contacts into envelopes for the contact topic."""
    return encode_rows(
        contacts.select(*CONTACT_SCHEMA.names), CONTACT_TOPIC, as_dict_text=True
    )


def decode_contacts(messages: DataFrame) -> DataFrame:
    """Decode messages from the contact topic."""
    df = messages.where(F.col("topic") == CONTACT_TOPIC)
    contact = parse_dict_text(try_decode_utf8("msg_value"), CONTACT_SCHEMA)
    reason = (
        _payload_encoding_error()
        .when(F.isnull("_contact"), "malformed")
        .alias("reason")
    )
    return with_column_barrier(df, "_contact", contact).select(
        *messages.columns, reason, "_contact.*"
    )
