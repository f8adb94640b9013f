"""Reading and writing export files. All damaged lines here are made up for the tests."""

import gzip
from pathlib import Path

import pytest

from pricemend.plans import exports, ingest
from pricemend.sources import csv_output
from pricemend.sources.capture_csv import get_accepted_rows, read_exports
from pricemend.sources.published import current_version
from pricemend.sources.workspace import create_local_df
from tests.helpers import assert_same_rows, capture_time, captures, values

HEADER = "capturedAt,shopId,itemId,modelId,price,shop_rating,brand"
KEY_FIELDS = "2024-03-01 10:00:00,1,2,3"
EXPECTED_STATUSES = {
    f"{KEY_FIELDS},1500,4.5,Acme": "accepted",
    f'{KEY_FIELDS},"1500.00",-0.5,"a, ""b"""': "accepted",
    f"{KEY_FIELDS},-9223372036854775808,,": "accepted",
    "2024-02-29T23:59:59.123456,1,2,3,,,": "accepted",
    f'{KEY_FIELDS},1,1,"' + 'a,""' * 50_000 + '"': "accepted",
    "": "skipped",
    HEADER: "skipped",
    " ": "bad_shape",
    f"{KEY_FIELDS},1500,4.5": "bad_shape",
    f"{KEY_FIELDS},1500,4.5,Acme,": "bad_shape",
    f'{KEY_FIELDS},1500,4.5,"Acme': "bad_shape",
    f'{KEY_FIELDS},1500,4.5,Ac"me': "bad_shape",
    f'{KEY_FIELDS},1500,4.5,"Ac"me': "bad_shape",
    "yesterday,1,,3,x,,": "missing_key",
    "2023-02-29 10:00:00,1,2,3,x,,": "bad_time",
    "2024-03-01 10:00,1,2,3,,,": "bad_time",
    "2024-03-01 10:00:00Z,1,2,3,,,": "bad_time",
    "2024-03-01 10:00:00.1234567,1,2,3,,,": "bad_time",
    f"{KEY_FIELDS},1500.5,,": "bad_number",
    f"{KEY_FIELDS}, 1500,,": "bad_number",
    f'{KEY_FIELDS},"12,500",,': "bad_number",
    f"{KEY_FIELDS},9223372036854775808,,": "bad_number",
    f"{KEY_FIELDS},,1e3,": "bad_number",
    f"{KEY_FIELDS},,NaN,": "bad_number",
    f"{KEY_FIELDS},,-17{'0' * 307},": "accepted",
    f"{KEY_FIELDS},,-18{'0' * 307},": "bad_number",
}


def write_export(path, *lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def test_line_status_comes_from_first_matching_rule(spark, tmp_path):
    lines_df = read_exports(
        spark, write_export(tmp_path / "7.csv", HEADER, *EXPECTED_STATUSES)
    )
    statuses = [
        reason or status
        for status, reason in values(lines_df, "status", "reason", order="line_no")
    ]
    assert statuses == ["header", *EXPECTED_STATUSES.values()]
    assert values(
        get_accepted_rows(lines_df), "file_id", "price", "brand", order="line_no"
    )[:3] == [
        (7, 1500, "Acme"),
        (7, 1500, 'a, "b"'),
        (7, -(2**63), None),
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    input_dir = tmp_path / "in box"
    write_export(
        input_dir / "a+b 100%.csv", "﻿" + HEADER, f"{KEY_FIELDS},10,,NA", end="\r\n"
    )
    reordered_csv = "fetch_ms,price,modelId,itemId,shopId,capturedAt\nslow,20,9,8,7,2024-03-01 10:00:00"
    (input_dir / "later").mkdir()
    (input_dir / "later" / "b.csv.gz").write_bytes(
        gzip.compress(reordered_csv.encode())
    )
    accepted_df = get_accepted_rows(read_exports(spark, str(input_dir)))
    assert values(
        accepted_df, "file_name", "line_no", "model_id", "price", "brand", order="price"
    ) == [
        ("a+b 100%.csv", 2, 3, 10, "NA"),
        ("later/b.csv.gz", 2, 9, 20, None),
    ]


def test_ingestion_is_idempotent(spark, tmp_path):
    write_export(
        tmp_path / "in" / "1.csv",
        HEADER,
        f"{KEY_FIELDS},10,,",
        f"{KEY_FIELDS},10,,",
        f"{KEY_FIELDS},,,",
        "cut off",
    )
    for _ in range(2):
        history_df = ingest.ingest_history(
            spark, f"{tmp_path}/in", f"{tmp_path}/history"
        )
        anchors_df, gaps_df = ingest.ingest_outage(
            spark, f"{tmp_path}/in", f"{tmp_path}/outage"
        )
    assert (history_df.count(), anchors_df.count(), gaps_df.count()) == (3, 2, 1)
    assert all("capture_date=2024-03-01" in path for path in history_df.inputFiles())


def test_complete_files_changes_only_prices(spark, tmp_path):
    history_path = write_export(
        tmp_path / "history.csv", HEADER, "2024-02-01 10:00:00,1,2,3,100,4.9,Acme"
    )
    outage_path = write_export(
        tmp_path / "outage.csv",
        HEADER,
        '2024-03-01T10:00:00.500,"1",2,3,,, x ',
        "",
        f'{KEY_FIELDS},"150.0",4.50,"a,b"',
        "cut off",
    )
    exports.complete_files(spark, history_path, outage_path, f"{tmp_path}/done")
    output_path = Path(current_version(spark, f"{tmp_path}/done").folder) / "outage.csv"
    assert output_path.read_text().splitlines() == [
        HEADER,
        '2024-03-01T10:00:00.500,"1",2,3,150,, x ',
        "",
        f'{KEY_FIELDS},150,4.50,"a,b"',
        "cut off",
    ]


@pytest.mark.parametrize("brand", [' a, "b" ', "back\\slash", None])
def test_csv_output_round_trips(spark, tmp_path, brand):
    df = captures(
        spark, {"captured_at": capture_time(9, hours=2, microseconds=7), "brand": brand}
    )
    csv_output.write_csv(df, f"{tmp_path}/rows")
    assert_same_rows(csv_output.read_csv(spark, f"{tmp_path}/rows", df.schema), df)


def test_read_exports_prunes_unrequested_columns_before_staging(spark, tmp_path):
    # Synthetic exports, one with a malformed price.
    (tmp_path / "1.csv").write_text('brand,price\n"a,b",7\nc,"8.0"\nd,x\ne,\n')
    (tmp_path / "2.csv").write_text("price,shopId\n9,1\n")
    prices_df = read_exports(spark, str(tmp_path), only=["price"])
    assert values(prices_df, "price", order=["file_id", "line_no"]) == [
        None,
        7,
        8,
        None,
        None,
        None,
        9,
    ]
    assert not any(
        "brand" in spark.read.parquet(path).columns for path in prices_df.inputFiles()
    )
