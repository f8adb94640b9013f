"""Tests for streaming jobs with out-of-order data, mid-batch failures and late corrections."""

import pyarrow.parquet as pq
import pytest

from pricemend.operators.cleaning import response_rate_median
from pricemend.operators.last_price import LastPrices
from pricemend.queries import exports, streams
from pricemend.schema import FEED_SCHEMA
from pricemend.sources import tables
from pricemend.sources.archives import restore_exports
from pricemend.streaming.ingest import CaptureIngest, ExportIngest
from pricemend.streaming.monitors import CaptureHealthMonitor
from pricemend.streaming.outage import LiveReconstruction
from pricemend.streaming.variants import LatestAttributes, PriceChanges
from tests.helpers import (
    assert_same_rows,
    capture_time,
    captures,
    crash_and_resume,
    messages,
    sql,
    values,
)


def make_seeded_attributes_job(spark, job_dir, history_df):
    job = LatestAttributes(spark, job_dir)
    job.seed(history_df)
    return job


def test_export_ingest_loads_each_file_exactly_once(spark, odd_dir, tmp_path):
    job = ExportIngest(spark, f"{tmp_path}/job", f"{tmp_path}/inbox")
    archive_df = tables.history_csv(spark, odd_dir)
    restore_exports(archive_df.filter("file_id > 10"), job.inbox)
    crash_and_resume(job, job.source())
    restore_exports(archive_df.filter("file_id <= 10"), job.inbox)
    job.catch_up(job.source())
    ledger_df = job.result()
    assert_same_rows(
        ledger_df.drop("file_name"), sql(odd_dir, streams.EXPORT_LEDGER_SQL)
    )
    stored_df = job.tables["captures"].read().drop("file_name", "line_no")
    assert_same_rows(
        stored_df, sql(odd_dir, exports.INGEST_HISTORY_CSV_SQL).drop(["line_no"])
    )
    assert job.tables["quarantine"].read().count() == sum(
        values(ledger_df, "n_rejected")
    )


def test_micro_batches_keep_aqe_enabled_for_skew_handling(spark, tmp_path):
    job = CaptureIngest(spark, f"{tmp_path}/job", rate_median=None)
    aqe_settings = []
    job.apply = lambda batch_df, _: aqe_settings.append(
        batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
    )
    messages(spark, {}).write.parquet(f"{tmp_path}/inbox")
    job.catch_up(spark.readStream.schema(FEED_SCHEMA).parquet(f"{tmp_path}/inbox"))
    assert aqe_settings == ["true"]


def test_message_with_invalid_price_is_quarantined_once(spark, tmp_path):
    job = CaptureIngest(spark, str(tmp_path), rate_median=None)
    for batch_id in range(2):
        job.apply(
            job.transform(messages(spark, {"price": 0}, {"price": -1}, {})), batch_id
        )
    assert values(job.result(), "message_id") == [1]
    assert values(job.quarantine.read(), "message_id") == [2, 3]


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    job = CaptureIngest(spark, str(tmp_path), rate_median=None)
    batch_df = job.transform(messages(spark, {"price": 5}))
    job.apply(batch_df, 7)
    with pytest.raises(RuntimeError, match="checkpoint"):
        job.apply(batch_df, 0)


@pytest.mark.parametrize(
    ("make_job", "n_written"),
    [(LatestAttributes, 10), (PriceChanges, 10), (CaptureHealthMonitor, 11)],
)
def test_rows_written_scale_with_batch_size_not_table_size(
    spark, tmp_path, make_job, n_written
):
    def apply_and_count_rows(batch_id, message_ids):
        batch_df = messages(
            spark,
            *({"message_id": n, "model_id": n % 500, "price": n} for n in message_ids),
        )
        job.apply(job.transform(batch_df), batch_id)
        return sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*"))

    job = make_job(spark, str(tmp_path))
    initial_count = apply_and_count_rows(0, range(500))
    assert apply_and_count_rows(1, range(500, 510)) - initial_count == n_written


@pytest.mark.parametrize("fold_every", [1, 50])
def test_correction_retracts_price_change_and_late_capture_adds_two(
    spark, tmp_path, fold_every
):
    job = PriceChanges(spark, str(tmp_path), fold_every)

    def apply_and_get_changes(batch_id, *events):
        batch = [
            {"message_id": n, "captured_at": capture_time(day), "price": price}
            for n, day, price in events
        ]
        job.apply(job.transform(messages(spark, *batch)), batch_id)
        return values(job.result(), "previous_price", "price", order="captured_at")

    assert apply_and_get_changes(0, (1, 0, 100), (2, 2, 120)) == [(100, 120)]
    assert apply_and_get_changes(1, (3, 2, 100)) == []
    assert apply_and_get_changes(2, (4, 1, 80)) == [(100, 80), (80, 100)]


def test_missing_prices_are_imputed_on_arrival_and_recomputed_only_for_days_with_new_anchors(
    spark, tmp_path
):
    job = LiveReconstruction(
        spark, str(tmp_path), LastPrices.fit(captures(spark, {"price": 100}))
    )

    def apply_and_get_prices(batch_id, *rows):
        batch = [
            {"row_id": n, "captured_at": capture_time(day), "price": price}
            for n, day, price in rows
        ]
        job.apply(job.transform(captures(spark, *batch)), batch_id)
        return values(job.result(), "price")

    assert apply_and_get_prices(0, (1, 1, None), (2, 2, None)) == [100, 100]
    first_day_files = job.prices.read([capture_time(1).date()]).inputFiles()
    assert apply_and_get_prices(1, (3, 2, 150)) == [100, 150, 150]
    folders_before = set(job.prices.folders())
    assert apply_and_get_prices(2, (4, 2, None)) == [100, 150, 150, 150]
    assert job.prices.read([capture_time(1).date()]).inputFiles() == first_day_files
    assert folders_before < set(job.prices.folders())
