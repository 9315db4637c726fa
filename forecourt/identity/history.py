"""Official customer records as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, max_by, struct

from forecourt.identity.shadows import PROFILE_ATTRIBUTES
from forecourt.operators.sequences import with_running_aggregates
from forecourt.sources.scratch import materialize
from forecourt.warehouse.cleaning import normalize_contacts


def build_profile_history(sync_records: DataFrame) -> DataFrame:
    """Build one row per customer profile version, valid over ``[valid_from, valid_to)``.

    The dimension holds only the current state and segment; this supports point-in-time lookups.
    The current version has a null ``valid_to``. Ties on ``synced_at`` go to the highest
    ``sync_id``, and a record that is unchanged after normalisation creates no new version.
    """
    profile = struct(*PROFILE_ATTRIBUTES)
    records = materialize(
        normalize_contacts(sync_records)
        .groupBy("customer_id", col("synced_at").alias("valid_from"))
        .agg(max_by(profile, "sync_id").alias("profile"))
    )
    changes = materialize(
        with_running_aggregates(
            records, "customer_id", ["valid_from"], latest={"before": col("profile")}
        )
        .filter(~col("profile").eqNullSafe(col("before")))
        .select("customer_id", "profile.*", "valid_from")
    )
    next_change = {"valid_to": col("valid_from")}
    return with_running_aggregates(
        changes, "customer_id", [desc("valid_from")], latest=next_change
    )
