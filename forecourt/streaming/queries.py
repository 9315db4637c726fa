"""Entry points that run the streaming jobs against a directory of raw tables.

Each function processes all available data and returns its output table. Calling it again with the
same ``output_dir`` resumes from the checkpoint and reads only new files. If ``pace`` sets a trigger
interval, the job keeps running instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from forecourt.rules import AS_OF
from forecourt.sources.scratch import resolve_output_folder
from forecourt.sources.tables import RawTables
from forecourt.streaming.daily import CampaignResponse, QualityMonitor
from forecourt.streaming.events import EventLog
from forecourt.streaming.feeds import read_table_stream
from forecourt.streaming.follow_ups import DeadlineMonitor, FollowUpOutbox
from forecourt.streaming.pending import PendingFollowUps
from forecourt.streaming.profiles import EngagementFeatures, ShadowProfiles
from forecourt.streaming.runner import AVAILABLE_NOW, TriggerConfig, await_all
from forecourt.streaming.sessions import ContactSessions
from forecourt.warehouse.cleaning import build_dimension, registrations


def stream_webhook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest webhooks into a typed, deduplicated event table, quarantining malformed payloads."""
    job = EventLog(spark, resolve_output_folder(spark, output_dir))
    deliveries = read_table_stream(spark, data_dir, "crm_webhooks", pace.max_files)
    await_all(job.start(deliveries, pace.every))
    return job.table.read()


def stream_follow_up_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Create one follow-up email request per test drive, due within two hours of the drive."""
    job = FollowUpOutbox(spark, resolve_output_folder(spark, output_dir))
    deliveries = read_table_stream(spark, data_dir, "crm_webhooks", pace.max_files)
    dimension = build_dimension(RawTables(spark, data_dir).customers)
    await_all(job.start(deliveries, dimension, pace.every))
    return job.table.read()


def stream_pending_follow_ups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track follow-ups without an email and release them when the customer sync provides one."""
    job = PendingFollowUps(spark, resolve_output_folder(spark, output_dir))
    deliveries = read_table_stream(spark, data_dir, "crm_webhooks", pace.max_files)
    sync = read_table_stream(spark, data_dir, "customer_sync", pace.max_files)
    dimension = build_dimension(RawTables(spark, data_dir).customers)
    await_all(job.start(deliveries, sync, dimension, pace.every))
    return job.table.read()


def stream_follow_up_deadlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track whether each test drive's follow-up email was sent within two hours."""
    job = DeadlineMonitor(spark, resolve_output_folder(spark, output_dir))
    deliveries = read_table_stream(spark, data_dir, "crm_webhooks", pace.max_files)
    await_all(job.start(deliveries, pace.every))
    return job.table.read()


def stream_shadow_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Create placeholder profiles for unknown ids and merge official records as they arrive."""
    job = ShadowProfiles(spark, resolve_output_folder(spark, output_dir))
    interactions = read_table_stream(
        spark, data_dir, "raw_interactions", pace.max_files
    )
    sync = read_table_stream(spark, data_dir, "customer_sync", pace.max_files)
    await_all(
        job.start(interactions, sync, RawTables(spark, data_dir).customers, pace.every)
    )
    return job.table.read()


def stream_engagement_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Incrementally update each customer's recency, 90-day activity and campaign response."""
    job = EngagementFeatures(spark, resolve_output_folder(spark, output_dir), as_of)
    interactions = read_table_stream(
        spark, data_dir, "raw_interactions", pace.max_files
    )
    dimension = registrations(RawTables(spark, data_dir).customers)
    await_all(job.start(interactions, dimension, pace.every))
    return job.table.read()


def stream_campaign_response(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the daily response rate of active campaigns per channel."""
    raw = RawTables(spark, data_dir)
    job = CampaignResponse(spark, resolve_output_folder(spark, output_dir))
    interactions = read_table_stream(
        spark, data_dir, "raw_interactions", pace.max_files
    )
    await_all(
        job.start(interactions, registrations(raw.customers), raw.campaigns, pace.every)
    )
    return job.table.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Monitor orphans, invalid values and delays per load day, alerting above 15% orphans."""
    job = QualityMonitor(spark, resolve_output_folder(spark, output_dir))
    interactions = read_table_stream(
        spark, data_dir, "raw_interactions", pace.max_files
    )
    await_all(job.start(interactions, RawTables(spark, data_dir).customers, pace.every))
    return job.table.read()


def stream_contact_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Group each customer's interactions into sessions with gaps of at most 30 minutes."""
    job = ContactSessions(spark, resolve_output_folder(spark, output_dir))
    interactions = read_table_stream(
        spark, data_dir, "raw_interactions", pace.max_files
    )
    await_all(job.start(interactions, pace.every))
    return job.table.read().drop("channel_names")
