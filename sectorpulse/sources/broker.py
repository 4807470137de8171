"""Source and sink for the order topic on Kafka or any Kafka-compatible service.

Requires Spark's Kafka connector (`spark-sql-kafka-0-10`) on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sectorpulse.functions.times import to_utc_ntz

MAX_MESSAGES_PER_BATCH = 5_000_000


@dataclass(frozen=True)
class Topic:
    """Connection settings for a Kafka topic. Connector `options` may contain secrets, so the repr omits them."""

    servers: str
    name: str = "orders"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def source_options(self) -> dict[str, str]:
        """Return Kafka source options. New streams start at the earliest offset; restarts resume from the checkpoint."""
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MAX_MESSAGES_PER_BATCH),
        }
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def sink_options(self) -> dict[str, str]:
        defaults = {"topic": self.name, "kafka.acks": "all"}
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    def stream(self, spark: SparkSession) -> DataFrame:
        return as_messages(
            spark.readStream.format("kafka").options(**self.source_options()).load()
        )

    def send(self, events: DataFrame) -> None:
        """Publish each row's `key` and `value` as one message. Raises unless the broker acknowledges every message."""
        events.select("key", "value").write.format("kafka").options(
            **self.sink_options()
        ).save()


def as_messages(records: DataFrame) -> DataFrame:
    """Map Kafka connector records to the message schema used by the jobs."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("offset_no"),
        to_utc_ntz("timestamp").alias("enqueued_at"),
        col("value").alias("payload"),
    )


def sasl_plain_options(user: str, password: str) -> dict[str, str]:
    """Build options for SASL/PLAIN over TLS. For Event Hubs, pass `$ConnectionString` and the connection string."""
    user, password = (
        credential.replace("\\", "\\\\").replace('"', '\\"')
        for credential in (user, password)
    )
    login_module = "org.apache.kafka.common.security.plain.PlainLoginModule"
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": f'{login_module} required username="{user}" password="{password}";',
    }
