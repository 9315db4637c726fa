"""Parse CRM webhook deliveries into typed events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    explode_outer,
    from_json,
    get,
    lit,
    sha2,
    when,
)

from forecourt.functions.columns import MONEY_TYPE
from forecourt.functions.parsing import ISO_SECONDS, parse_time

EMAIL_SENT = "email_sent"
ARRIVAL_ORDER = ("received_at", "delivery_id")

PAYLOAD_SCHEMA = f"""struct<
    event_id: string,
    event_type: string,
    occurred_at: string,
    data: struct<transaction_id: string, customer_id: string, amount: {MONEY_TYPE}>
>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse each payload into columns and set a rejection ``reason`` on invalid deliveries."""
    # from_json ignores trailing content after the first object. To detect it, wrap the payload in
    # an array with a trailing sentinel, which parses as the second element only after exactly one
    # complete value. The sentinel is the payload's own hash, so a payload cannot forge it.
    sentinel = sha2("payload", 256)
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"event_id":"'), sentinel, lit('"}]')
    )
    event_array = from_json(
        wrapped_payload, f"array<{PAYLOAD_SCHEMA}>", _STRICT_JSON_OPTIONS
    )
    # A generator is evaluated once per row; a plain column would be parsed again in each filter.
    parsed = deliveries.select("*", explode_outer(array(event_array)).alias("_events"))
    has_sentinel = (array_size("_events") == 2) & (
        get("_events", 1)["event_id"] == sentinel
    )
    event = when(has_sentinel, get("_events", 0))
    flattened = parsed.select(
        *deliveries.columns,
        event.isNotNull().alias("is_object"),
        event["event_id"].alias("event_id"),
        event["event_type"].alias("event_type"),
        parse_time(event["occurred_at"], ISO_SECONDS).alias("occurred_at"),
        *(
            event["data"][name].alias(name)
            for name in ("transaction_id", "customer_id", "amount")
        ),
    )
    reason = (
        when(col("payload").isNull(), "no payload")
        .when(~col("is_object"), "not one JSON object")
        .when(col("event_id").isNull(), "no event_id")
        .when(col("event_type").isNull(), "no event_type")
        .when(col("transaction_id").isNull(), "no transaction_id")
        .when(col("occurred_at").isNull(), "no readable occurred_at")
    )
    return flattened.withColumn("reason", reason).drop("is_object")


def valid_events(deliveries: DataFrame) -> DataFrame:
    """Return the events from valid deliveries, without deduplicating redeliveries."""
    return (
        parse_deliveries(deliveries)
        .filter(col("reason").isNull())
        .drop("reason", "payload")
    )
