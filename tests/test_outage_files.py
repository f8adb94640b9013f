"""Tests for the streaming service that writes predictions for each outage export."""

import csv

import pytest

from pricemend.operators.fitted_state import FittedState
from pricemend.plans import training
from pricemend.sources import tables
from pricemend.streaming.outage_files import OutageFileService
from tests.helpers import TINY_PRESET, crash_and_resume, values

# Synthetic exports. The third line of the first file is intentionally truncated.
HEADER = "note,modelId,capturedAt,shopId,itemId,price"
EXPORTS = {
    "dear.csv": [
        HEADER,
        '"a, b",1,2024-03-09 08:00:00,1,1,',
        "cut,1",
        "",
        "c,1,2024-03-09T09:00:00,1,1,900000.0",
    ],
    "cheap one.csv": [
        HEADER,
        "d,1,2024-03-09 09:00:00,1,1,30",
        *["e,1,2024-03-09 08:00:00,1,1,"] * 2,
    ],
    "unpriced.csv": ["capturedAt,shopId,itemId,modelId", "2024-03-09 08:00:00,1,1,1"],
    "empty.csv": [HEADER],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("service")


@pytest.fixture(scope="module")
def service(spark, odd_dir, folder):
    """Process two exports in one micro-batch, replay that batch, then process two more after a restart."""
    history_df = tables.price_history(spark, odd_dir)
    tiers = training.train(
        training.prepare_training(history_df), f"{folder}/models", TINY_PRESET
    )
    job = OutageFileService(
        spark,
        f"{folder}/job",
        f"{folder}/in",
        f"{folder}/out",
        FittedState.fit(history_df),
        tiers,
    )
    (folder / "in").mkdir()
    for file_names, run_job in (
        (list(EXPORTS)[:2], crash_and_resume),
        (list(EXPORTS)[2:], OutageFileService.catch_up),
    ):
        for file_name in file_names:
            (folder / "in" / file_name).write_text("\n".join(EXPORTS[file_name]))
        run_job(job, job.source())
    return job


def read_prediction_lines(folder, export_name, kind):
    return (
        (folder / "out" / export_name / f"predictions_{kind}.csv")
        .read_text()
        .splitlines()
    )


def test_output_preserves_accepted_lines_and_fills_only_gaps(service, folder):
    header, gap, anchor = read_prediction_lines(folder, "dear.csv", "final")
    price = int(gap.removeprefix(EXPORTS["dear.csv"][1]))
    assert (header, anchor) == (HEADER, EXPORTS["dear.csv"][-1]) and price > 100_000
    assert read_prediction_lines(folder, "dear.csv", "product") == [
        "shopId,itemId,modelId,date,price",
        f"1,1,1,2024-03-09,{price}",
    ]
    assert [
        len(read_prediction_lines(folder, "empty.csv", kind))
        for kind in ("final", "global", "product")
    ] == [1, 1, 1]
    (row,) = csv.DictReader(read_prediction_lines(folder, "unpriced.csv", "final"))
    assert int(row["price"]) > 0


def test_ledger_and_quarantine_records_are_written_exactly_once(service):
    ledger_df = service.tables["ledger"].read()
    assert values(
        ledger_df, "file_name", "n_rejected", "n_rows", "n_filled", "n_still_null"
    ) == [
        ("cheap one.csv", 0, 3, 2, 0),
        ("dear.csv", 1, 2, 1, 0),
        ("empty.csv", 0, 0, 0, 0),
        ("unpriced.csv", 0, 1, 1, 0),
    ]
    rejected_df = service.tables["quarantine"].read()
    assert values(rejected_df, "file_name", "line_no", "reason") == [
        ("dear.csv", 3, "bad_shape")
    ]
