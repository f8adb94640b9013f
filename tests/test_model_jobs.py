"""Tests for the tier training and scoring jobs.

Invariants are checked on both the regular and edge-case ("odd") datasets. Accuracy is checked only on the
regular one: the edge-case data has far more price outliers than 1% caps can clip, and they dominate squared loss.
"""

import csv
import os
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from pricemend.models.settings import PRESET_SETTING, STANDARD, get_session_preset
from pricemend.operators.features import FEATURES
from pricemend.operators.sampling import last_holdout
from pricemend.plans.training import load_tiers, train_until_converged
from pricemend.queries import exports
from pricemend.queries.calibration import CALIBRATED_LAST_PRICES_SQL, calibrated_sql
from pricemend.queries.maintenance import MERGE_FEED_INTO_HISTORY_SQL
from pricemend.queries.preparation import CAP_PRICE_OUTLIERS_SQL
from pricemend.queries.sql_parts import CAPTURE_DATE_SQL, CAPTURE_KEY_SQL
from pricemend.queries.statistics import ITEM_PRICE_STATS_SQL, VARIANT_PRICE_STATS_SQL
from pricemend.schema import TIERS
from pricemend.sources import tables
from pricemend.sources.published import Table
from pricemend.sources.workspace import get_shared_folder
from tests.helpers import sql, query_scalar

LAST_DAY_SQL = (
    f"(SELECT max({CAPTURE_DATE_SQL}) FROM price_history WHERE price IS NOT NULL)"
)

parametrize_regular_data = pytest.mark.parametrize(
    "data_dir", ["regular"], indirect=True
)
parametrize_raw_file_queries = pytest.mark.parametrize(
    "query", [exports.train_and_reconstruct_files, exports.serve_outage_files]
)


@pytest.fixture(scope="module", params=["regular", "odd"])
def data_dir(request, data_dir, odd_dir):
    return data_dir if request.param == "regular" else odd_dir


@pytest.fixture(scope="module")
def preset(spark, data_dir, odd_dir):
    """Yield the default preset for accuracy checks, or the ten-tree preset for invariant-only checks."""
    if data_dir == odd_dir:
        spark.conf.set(PRESET_SETTING, "quick")
    yield get_session_preset(spark)
    spark.conf.unset(PRESET_SETTING)


def median_baseline_error(data_dir, day_sql=LAST_DAY_SQL):
    """Return a day's median absolute error for a baseline that predicts the median of all prior days' prices."""
    baseline_sql = f"(SELECT median(price) FROM price_history WHERE {CAPTURE_DATE_SQL} < {day_sql})"
    return query_scalar(
        data_dir,
        f"SELECT median(abs(price - {baseline_sql})) FROM price_history WHERE {CAPTURE_DATE_SQL} = {day_sql}",
    )


def distance_from_last_price(data_dir, actual, column):
    """Return the median relative difference between ``column`` and the variant's last price over outage gaps."""
    statement = f"""
        SELECT median(abs(found.{column} / model_price_last - 1))
        FROM found JOIN outage_rows due USING (row_id)
        JOIN ({VARIANT_PRICE_STATS_SQL}) known ON known.model_id = due.model_id
        WHERE due.price IS NULL AND model_price_last > 0"""
    return query_scalar(data_dir, statement, found=actual)


def calibrated_outage_sql(prediction_col, trusted_predicate="true"):
    """Build SQL that calibrates the outage rows using ``prediction_col`` from the ``raw`` table."""
    predictions_sql = f"""(
        SELECT row_id, {CAPTURE_KEY_SQL}, capture_date, cat_id, due.price, raw.{prediction_col} AS raw_price,
               CASE WHEN NOT ({trusted_predicate}) THEN NULL WHEN raw.{prediction_col} > 0 THEN due.price / raw.{prediction_col}
                    WHEN due.price IS NOT NULL THEN 1 END AS ratio
        FROM {CALIBRATED_LAST_PRICES_SQL} due JOIN raw USING (row_id))"""
    return calibrated_sql(predictions_sql, "capture_date")


def read_latest_csv_rows(spark, label, name):
    """Read a CSV's rows, in file order, from the latest output with ``label`` in the shared folder."""
    return read_matching_csv_rows(spark, label, f"version=*/{name}/part-*")


def read_matching_csv_rows(spark, label, pattern):
    latest_dir = max(
        Path(get_shared_folder(spark)).glob(f"pricemend/{label}-*"),
        key=os.path.getmtime,
    )
    part_files = sorted(latest_dir.glob(pattern))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text("utf-8").split("\n"))
    ]


@parametrize_regular_data
def test_converged_tiers_stop_early_and_beat_constant_baseline(
    spark, data_dir, tmp_path
):
    low_patience_preset = {
        name: replace(STANDARD[name], tree_budget=200, max_depth=5, patience=8)
        for name in TIERS
    }
    history_df = tables.price_history(spark, data_dir)
    rounds_df = (
        train_until_converged(
            history_df, f"{tmp_path}/models", str(tmp_path), low_patience_preset
        )
        .groupBy("tier")
        .max()
    )
    curves_df = Table(spark, f"{tmp_path}/curves").read()
    tiers = load_tiers(spark, f"{tmp_path}/models")
    for name, best_round, rounds_run in rounds_df.select(
        "tier", "max(best_round)", "max(rounds_run)"
    ).collect():
        assert (
            tiers[name].trees.getNumTrees,
            curves_df.filter(col("tier") == name).count(),
        ) == (best_round, rounds_run)
        assert rounds_run == best_round + 8
    errors = Table(spark, f"{tmp_path}/errors").read().collect()
    assert len(errors) == 2 and all(
        row.squared_log_error < row.constant_squared_log_error / 10 for row in errors
    )
