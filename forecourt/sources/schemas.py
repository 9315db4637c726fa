"""Expected table schemas. Input files may have columns in any order and may include extra columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from forecourt.functions.columns import named

_STRING = StringType()
_TIMESTAMP = TimestampNTZType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_MONEY = DecimalType(18, 2)


def _columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


CUSTOMERS = _columns(
    customer_id=_STRING,
    email=_STRING,
    phone=_STRING,
    birth_date=_TIMESTAMP,
    created_at=_TIMESTAMP,
    state=_STRING,
    segment=_STRING,
)
INTERACTIONS = _columns(
    interaction_id=_STRING,
    customer_id=_STRING,
    interaction_date=_TIMESTAMP,
    channel=_STRING,
    campaign_id=_STRING,
    outcome=_STRING,
    duration_seconds=DoubleType(),
)
TRANSACTIONS = _columns(
    transaction_id=_STRING,
    customer_id=_STRING,
    transaction_date=_TIMESTAMP,
    transaction_type=_STRING,
    amount=_MONEY,
)
CAMPAIGNS = _columns(
    campaign_id=_STRING, channel=_STRING, start_date=_TIMESTAMP, end_date=_TIMESTAMP
)

ANNOTATED_INTERACTIONS = _columns(INTERACTIONS, notes=_STRING)
LOADED_INTERACTIONS = _columns(ANNOTATED_INTERACTIONS, loaded_at=_TIMESTAMP)
LOADED_TRANSACTIONS = _columns(TRANSACTIONS, loaded_at=_TIMESTAMP)

CUSTOMER_SYNC = _columns(_columns(sync_id=_LONG, synced_at=_TIMESTAMP), CUSTOMERS)
DEALER_LOGS = _columns(
    log_id=_LONG,
    dealer_code=_STRING,
    transaction_id=_STRING,
    customer_id=_STRING,
    logged_at=_TIMESTAMP,
    transaction_type=_STRING,
    amount=_MONEY,
)
WEBHOOK_DELIVERIES = _columns(
    delivery_id=_LONG, received_at=_TIMESTAMP, payload=_STRING
)
CSV_DROPS = _columns(
    file_id=_LONG, feed=_STRING, dropped_at=_TIMESTAMP, content=_STRING
)
CHURN_LABELS = _columns(customer_id=_STRING, churned=_BOOLEAN, holdout=_BOOLEAN)

CUSTOMER_360 = _columns(CUSTOMERS, is_duplicate_email=_BOOLEAN)
CLEAN_TRANSACTIONS = _columns(LOADED_TRANSACTIONS, amount_flag=_BOOLEAN)
CHURN_FEATURES = _columns(
    customer_id=_STRING,
    recency_days=_LONG,
    interaction_count_90d=_LONG,
    purchase_count=_LONG,
    days_since_last_purchase=_LONG,
    total_revenue=DecimalType(28, 2),
    campaign_response_rate=DoubleType(),
    has_test_drive=IntegerType(),
    avg_days_between_services=DoubleType(),
)

TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_interactions": LOADED_INTERACTIONS,
    "raw_transactions": LOADED_TRANSACTIONS,
    "raw_campaigns": CAMPAIGNS,
    "customer_sync": CUSTOMER_SYNC,
    "dealer_logs": DEALER_LOGS,
    "crm_webhooks": WEBHOOK_DELIVERIES,
    "csv_drops": CSV_DROPS,
    "churn_labels": CHURN_LABELS,
    "customer_360": CUSTOMER_360,
    "clean_interactions": LOADED_INTERACTIONS,
    "clean_transactions": CLEAN_TRANSACTIONS,
    "churn_features": CHURN_FEATURES,
}

EVENT_DATE_COLUMNS = {
    "interactions": "interaction_date",
    "transactions": "transaction_date",
}

# Columns the nightly batch does not require. They are still cast when present in an extract.
OPTIONAL_COLUMNS = frozenset({"transaction_id", "notes", "loaded_at"})


class InputError(Exception):
    """An input table is missing or lacks a required column."""


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast columns by name to the table's declared types. Other columns pass through.

    Values that cannot be cast become null.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    missing = sorted(set(TABLES[table].names) - OPTIONAL_COLUMNS - set(actual_types))
    if missing:
        raise InputError(f"{table} lacks required columns: {', '.join(missing)}")
    casts = {
        field.name: named(field.name).try_cast(field.dataType)
        for field in TABLES[table]
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def with_optional_columns(df: DataFrame, table: str) -> DataFrame:
    """Add any optional columns missing from an extract as typed nulls."""
    missing_fields = (field for field in TABLES[table] if field.name not in df.columns)
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
