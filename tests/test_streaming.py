"""Streaming results are independent of micro-batch boundaries and failure points."""

import json
import logging
import time
from decimal import Decimal
from operator import itemgetter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.sources import webhooks
from forecourt.sources.batches import BatchTable
from forecourt.sources.schemas import WEBHOOK_DELIVERIES
from forecourt.sources.tables import RawTables
from forecourt.specs import build_spec_sql
from forecourt.streaming import queries
from forecourt.streaming.daily import QualityMonitor
from forecourt.streaming.feeds import read_table_stream
from forecourt.streaming.follow_ups import FollowUpOutbox
from forecourt.streaming.pending import PendingFollowUps
from forecourt.streaming.runner import TriggerConfig, await_all
from tests import datasets
from tests.comparison import assert_same_table, run_sql
from tests.faults import stop_at_write
from tests.helpers import assert_rows_equal, at, create_dataframe

ARRIVAL_SORT_KEYS = {
    "crm_webhooks": itemgetter("received_at", "delivery_id"),
    # These two sources can arrive out of order, so they are left shuffled.
    "raw_interactions": lambda record: 0,
    "customer_sync": lambda record: 0,
}
OUTPUT_TABLES = {
    "stream_webhook_ingest": "events",
    "stream_follow_up_requests": "follow_up_outbox",
    "stream_pending_follow_ups": "pending_follow_ups",
    "stream_follow_up_deadlines": "follow_up_verdicts",
    "stream_shadow_profiles": "shadow_profiles",
    "stream_engagement_features": "engagement_features",
    "stream_campaign_response": "campaign_response",
    "stream_quality_monitor": "daily_quality",
    "stream_contact_sessions": "contact_sessions",
}


def run_with_injected_failures(spark, base_dir, query, output_table, tables):
    """Run four micro-batches, failing once before and once after a batch write."""
    data_dir = str(base_dir / "data")
    output_dir = str(base_dir / "output")
    for name in tables.keys() - ARRIVAL_SORT_KEYS.keys():
        datasets.write_part_file(data_dir, name, tables[name])
    for batch_id, failure_point in enumerate([None, "before", "after", None]):
        for name, sort_key in ARRIVAL_SORT_KEYS.items():
            records = sorted(tables[name], key=sort_key)
            size = len(records) // 4 + 1
            datasets.write_part_file(
                data_dir, name, records[batch_id * size : (batch_id + 1) * size]
            )
        if failure_point:
            with stop_at_write(output_table, batch_id, failure_point), pytest.raises(
                StreamingQueryException
            ):
                query(spark, data_dir, output_dir)
        else:
            result = query(spark, data_dir, output_dir)
    return result, data_dir


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_stream_matches_spec_across_batches_and_restarts(spark, tmp_path, name):
    query = getattr(queries, name)
    tables = datasets.generate_edge_case_tables(seed=2)
    result, data_dir = run_with_injected_failures(
        spark, tmp_path, query, OUTPUT_TABLES[name], tables
    )
    assert_same_table(result, run_sql(data_dir, build_spec_sql(name)))


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_stream_matches_spec_with_single_row_batches(spark, tmp_path, name):
    """Cover repeat contacts, an unknown customer and a pre-drive email arriving after the follow-up."""
    contacts = [("c00", "10:00"), ("x1", "10:00"), ("c00", "11:00"), ("c00", "10:30")]
    events = [("email_sent", "11:30"), ("test_drive", "10:00"), ("email_sent", "09:00")]
    tables = datasets.generate_edge_case_tables() | {
        "raw_campaigns": [("k0", "sms", at("2024-01-01"), at("2024-01-02"))],
        "raw_interactions": [
            (
                None,
                customer_id,
                at(f"2024-01-01 {hhmm}"),
                "sms",
                "k0",
                None,
                None,
                None,
                at("2024-01-02"),
            )
            for customer_id, hhmm in contacts
        ],
        "crm_webhooks": [
            (
                delivery_id,
                at("2024-01-02"),
                payload(event_type, f"2024-01-01T{hhmm}:00", customer_id="x1"),
            )
            for delivery_id, (event_type, hhmm) in enumerate(events)
        ],
        "customer_sync": [
            (n, at(f"2024-0{n}-01"), "x1", f"{n}@example.test") for n in (3, 2, 1)
        ],
    }
    for table, records in tables.items():
        for part in (
            [[record] for record in records]
            if table in ARRIVAL_SORT_KEYS
            else [records]
        ):
            datasets.write_part_file(tmp_path, table, part)
            time.sleep(0.01)
    result = getattr(queries, name)(
        spark, str(tmp_path), pace=TriggerConfig(max_files=1)
    )
    assert_same_table(result, run_sql(str(tmp_path), build_spec_sql(name)))


@pytest.mark.usefixtures("as_if_huge")
def test_batches_do_not_accumulate_scratch_data_or_shuffle_all_customers(
    spark, tmp_path, monkeypatch
):
    for day in range(10, 20):
        rows = [
            {"customer_id": key, "loaded_at": at("2024-01-01")}
            for key in ("0", str(day))
        ] * 40
        datasets.write_part_file(tmp_path, "raw_interactions", rows)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_write = BatchTable.write
    row_counts = []

    def write_and_count_scratch_rows(table, rows, batch):
        original_write(table, rows, batch)
        row_counts.append(
            sum(
                pq.read_metadata(p).num_rows
                for p in scratch_dir.glob("*/scope-*/*/part-*")
            )
        )

    monkeypatch.setattr(BatchTable, "write", write_and_count_scratch_rows)
    existing_paths = set(scratch_dir.glob("*/*"))
    customers = spark.range(50_000).selectExpr("string(id) AS customer_id")
    interactions = read_table_stream(
        spark, str(tmp_path), "raw_interactions", max_files_per_batch=1
    )
    await_all(QualityMonitor(spark, str(tmp_path)).start(interactions, customers))
    # With a hot key, the join checkpoints the customer rows it is about to shuffle.
    assert len(row_counts) == 10 and 2 <= min(row_counts) <= max(row_counts) < 10
    assert len(set(scratch_dir.glob("*/*")) - existing_paths) == 1


def test_pending_request_is_emitted_once_then_corrected(spark, tmp_path):
    def sync_customer(sync_id, synced_at):
        datasets.write_part_file(
            tmp_path,
            "customer_sync",
            [(sync_id, at(synced_at), "c1", f" {sync_id}@X ")],
        )
        return queries.stream_pending_follow_ups(spark, data_dir, data_dir).select(
            "email", "status"
        )

    delivery = (1, at("2024-01-01 10:05"), payload(customer_id="c1"))
    data_dir = datasets.write_tables(tmp_path, {"crm_webhooks": [delivery]})
    assert (
        queries.stream_pending_follow_ups(spark, data_dir, data_dir).first().status
        == "waiting"
    )
    assert_rows_equal(sync_customer(2, "2024-02-01"), [("2@x", "late")])
    assert_rows_equal(sync_customer(1, "2024-01-01 12:00"), [("1@x", "in_time")])
    assert_rows_equal(
        PendingFollowUps(spark, data_dir).outbox.read().select("email"), [("2@x",)]
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    def ingest_contacts(*contacts):
        rows = [
            (None, "c1", at(f"2024-01-01 {hhmm}"), channel)
            for hhmm, channel in contacts
        ]
        datasets.write_part_file(tmp_path, "raw_interactions", rows)
        return queries.stream_contact_sessions(spark, str(tmp_path), str(tmp_path))

    assert (
        ingest_contacts(("10:00", "sms"), ("10:00", "web"), ("11:00", "sms")).count()
        == 2
    )
    merged_session = ("c1", at("2024-01-01 10:00"), at("2024-01-01 11:00"), 4, 2, False)
    assert_rows_equal(ingest_contacts(("10:30", None)), [merged_session])


def payload(event_type="test_drive", occurred_at="2024-01-01T10:00:00", **data):
    """Build a synthetic JSON webhook payload."""
    event = {"event_id": "e1", "event_type": event_type, "occurred_at": occurred_at}
    return json.dumps(event | {"data": {"transaction_id": "t1"} | data})


def test_invalid_deliveries_are_quarantined_with_their_reason(spark, tmp_path):
    valid = payload()
    malformed = [
        valid[:-1],
        valid + "}",
        valid + " x",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    malformed += [
        valid.replace('"', "'"),
        payload(amount=float("nan")),
        "null",
        '"ok"',
        "",
    ]
    malformed += [valid + '],"x":[1', valid + '],"closed":true} junk', valid + ",{}]"]
    reasons = dict.fromkeys(malformed, "not one JSON object") | {
        None: "no payload",
        valid.replace("event_id", "Event_Id"): "no event_id",
        payload(event_type=None): "no event_type",
        payload(transaction_id=None): "no transaction_id",
        payload(occurred_at="2024-01-01T10:00:00Z"): "no readable occurred_at",
        payload(occurred_at="2023-02-29T10:00:00"): "no readable occurred_at",
    }
    bodies = [*reasons, f" \n{valid}\n"]
    deliveries = [
        (delivery_id, at("2024-01-02"), body) for delivery_id, body in enumerate(bodies)
    ]
    datasets.write_part_file(tmp_path, "crm_webhooks", deliveries)
    events = queries.stream_webhook_ingest(spark, str(tmp_path), str(tmp_path))
    assert_rows_equal(events.select("delivery_id"), [(len(reasons),)])
    quarantine = spark.read.parquet(f"{tmp_path}/invalid_deliveries")
    assert dict(quarantine.select("payload", "reason").collect()) == reasons


def test_amounts_round_to_cents_and_overflow_nulls_only_the_amount(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "9999999999999999.994": "9999999999999999.99",
    }
    bodies = [
        payload(amount="?", customer_id="c1").replace('"?"', a)
        for a in [*amounts, "1e16"]
    ]
    deliveries = create_dataframe(
        spark, WEBHOOK_DELIVERIES, [{"payload": body} for body in bodies]
    )
    expected = [("c1", Decimal(amount)) for amount in amounts.values()] + [("c1", None)]
    assert_rows_equal(
        webhooks.valid_events(deliveries).select("customer_id", "amount"), expected
    )


def test_late_email_event_corrects_missed_deadline(spark, tmp_path):
    def ingest_delivery(month, body):
        datasets.write_part_file(
            tmp_path, "crm_webhooks", [(month, at(f"2024-0{month}-02"), body)]
        )
        result = queries.stream_follow_up_deadlines(spark, str(tmp_path), str(tmp_path))
        return result.select("wait_seconds", "deadline_met")

    assert_rows_equal(ingest_delivery(1, payload()), [(None, False)])
    assert_rows_equal(
        ingest_delivery(5, payload("email_sent", "2024-01-01T12:00:00")), [(7200, True)]
    )


def test_running_stream_requests_email_in_same_batch_as_test_drive(spark, tmp_path):
    data_dir = datasets.write_tables(
        tmp_path, {"raw_customers": [("c1", "ana@example.test")]}
    )
    outbox = FollowUpOutbox(spark, data_dir)
    deliveries = read_table_stream(spark, data_dir, "crm_webhooks")
    customers = RawTables(spark, data_dir).customers
    (stream,) = outbox.start(deliveries, customers, every="100 milliseconds")
    try:
        for delivery_id, (transaction_id, expected_count) in enumerate(
            [("t1", 1), ("t1", 1), ("t2", 2)]
        ):
            body = payload(transaction_id=transaction_id, customer_id="c1")
            datasets.write_part_file(
                tmp_path, "crm_webhooks", [(delivery_id, at("2024-01-02"), body)]
            )
            stream.processAllAvailable()
            assert_rows_equal(
                outbox.table.read().select("email"),
                [("ana@example.test",)] * expected_count,
            )
    finally:
        stream.stop()


def test_alerts_only_when_orphan_rate_exceeds_fifteen_percent(spark, tmp_path, caplog):
    datasets.write_part_file(tmp_path, "raw_customers", [("c1",)])
    for day, orphan_count in [("2024-01-01", 4), ("2024-01-02", 3)]:
        ids = ["stranger"] * orphan_count + ["c1"] * (20 - orphan_count)
        rows = [
            {"customer_id": customer_id, "loaded_at": at(day)} for customer_id in ids
        ]
        datasets.write_part_file(tmp_path, "raw_interactions", rows)
    data_dir = str(tmp_path)
    with caplog.at_level(logging.WARNING, "forecourt"):
        daily_quality = queries.stream_quality_monitor(
            spark, data_dir, data_dir, TriggerConfig(max_files=1)
        )
    assert_rows_equal(
        daily_quality.select("orphan_count", "alert"), [(4, True), (3, False)]
    )
    assert "on 1 load day(s), most recently 2024-01-01" in caplog.text
    assert len(list(Path(tmp_path, "daily_quality", "changes").iterdir())) == 2
