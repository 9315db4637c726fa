"""Test that CSV jobs limit write and shuffle volume. All test data is synthetic."""

import gzip

import pytest
from pyspark.sql.functions import col, format_string, timestamp_seconds

from forecourt.operators.frames import union_by_name
from forecourt.plans.nightly import run_batch
from forecourt.sources import csv, files, scratch
from forecourt.sources.tables import RawTables
from tests.helpers import assert_rows_equal, create_dataframe
from tests.shuffles import shuffled


def test_nightly_batch_keeps_scratch_files_small(
    spark, monkeypatch, empty_dir, tmp_path
):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: f"{tmp_path}/scratch")
    extracts = RawTables(spark, empty_dir).extracts()
    events = spark.range(0, 30_000, numPartitions=1).select(
        format_string("I%011d", "id").alias("interaction_id"),
        timestamp_seconds(col("id") * 7)
        .cast("timestamp_ntz")
        .alias("interaction_date"),
    )
    extracts["interactions"] = union_by_name([extracts["interactions"], events])
    for name, df in extracts.items():
        csv.write_csv(df, f"{tmp_path}/raw_{name}.csv")
    events.write.parquet(f"{tmp_path}/ordinary")
    report = run_batch(spark, str(tmp_path), f"{tmp_path}/output")
    assert report.orphans.interaction_count == 30_000
    scratch_bytes = files.total_bytes(spark, f"{tmp_path}/scratch")
    assert 0 < scratch_bytes < 0.5 * files.total_bytes(spark, f"{tmp_path}/ordinary")


@pytest.mark.parametrize(("parts", "is_dealt_out"), [(1, True), (4, False)])
def test_read_extract_repartitions_only_when_file_count_is_low(
    spark, monkeypatch, tmp_path, parts, is_dealt_out
):
    monkeypatch.setattr(csv, "_SMALLEST_TASK_BYTES", 1000)
    ids = [f"{i:03}" for i in range(1000)]
    for part in range(parts):
        (tmp_path / f"{part}.csv").write_text("\n".join(["id", *ids[part::parts]]))
    with shuffled(spark) as shuffle_metrics:
        assert_rows_equal(
            csv.read_extract(spark, str(tmp_path)), [(row_id,) for row_id in ids]
        )
    assert (shuffle_metrics.rows > 0) == is_dealt_out


def test_gzipped_csv_limits_rows_per_file_and_round_trips(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv, "_GZIP_FILE_ROWS", 10)
    texts = [
        "a,b",
        '"q"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        " a ",
        "007",
        "São 🚗",
        "a\\",
        None,
    ]
    records = [(str(i), text) for i, text in enumerate(texts * 3)]
    df = create_dataframe(spark, "id string, text string", records)
    csv.write_csv(df.coalesce(1), str(tmp_path), gzip=True)
    contents = [gzip.decompress(path.read_bytes()) for path in tmp_path.glob("part-*")]
    assert [content.splitlines()[0] for content in contents] == [b"id,text"] * 3
    assert_rows_equal(csv.read_extract(spark, str(tmp_path)), records)
