"""Parser for the crawler's CSV exports, which have per-file headers and may contain malformed lines.

Spark's CSV source applies one column order to all files, silently repairs invalid quoting and does not
expose line numbers. Exports are therefore read as text and parsed by header name with column expressions.

Each line gets a ``status``: ``header``, ``skipped`` (empty, or a repeated header), ``accepted``
or ``rejected``. A rejected line's ``reason`` is the first of these that applies:

* ``bad_shape``: invalid quoting, or a field count that differs from the header's
* ``missing_key``: missing capture time, shop, item or variant
* ``bad_time``: not a valid ``yyyy-MM-dd HH:mm:ss`` timestamp (space or T, up to 6 fractional digits)
* ``bad_number``: not a plain decimal number, or not a 64-bit integer where one is required

Values are not trimmed. Empty fields and missing columns are null, and unknown columns are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
)

from pricemend.schema import CAPTURE_COLUMNS, CAPTURE_KEY, CAPTURE_TYPES, EXPORT_NAMES
from pricemend.sources.text_files import PLACE, number_lines, scan_text, with_headers

LINE_KEY = ("file_id", "file_name", "line_no")

# Match a field and its trailing comma. Possessive quantifiers prevent stack overflow on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Unquote a raw field; empty fields become null.
_UNQUOTE_TEMPLATE = """
    CASE WHEN {0} IN ('', '""') THEN NULL
         WHEN startswith({0}, '"') THEN replace(substr({0}, 2, length({0}) - 2), '""', '"')
         ELSE {0} END"""

# Cast expressions by target type; invalid values become null.
_CAST_TEMPLATES = {
    "timestamp_ntz": r"""
        CASE WHEN {0} RLIKE r'\A(?!0000)\d\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(?:\.\d{{1,6}})?\z'
             THEN try_cast({0} AS TIMESTAMP_NTZ) END""",
    "bigint": r"""
        CASE WHEN {0} RLIKE r'\A-?\d++(?:\.0++)?\z'
             THEN try_cast(substring_index({0}, '.', 1) AS BIGINT) END""",
    "double": r"""
        CASE WHEN {0} RLIKE r'\A-?\d++(?:\.\d++)?\z' AND abs(try_cast({0} AS DOUBLE)) < double('inf')
             THEN try_cast({0} AS DOUBLE) END""",
    "string": "{0}",
}


def read_exports(
    spark: SparkSession, path: str, keep_text: bool = False, only: Sequence[str] = ()
) -> DataFrame:
    """Read, parse and validate every line of the export file or directory at ``path``."""
    return parse_exports(scan_text(spark, path), path, keep_text, only)


def parse_exports(
    raw_df: DataFrame, path: str, keep_text: bool = False, only: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate the raw text scanned from ``path``.

    The result contains the line key, ``status``, ``reason``, ``price_index`` (the index of the price
    field, or -1), ``captured_text`` and the capture columns, which are valid for accepted lines only.
    ``line_text`` is populated for rejected lines, or for all lines if ``keep_text`` is set. The result is
    materialized once because callers split it into several outputs. Pass ``only`` to return just the
    line key and the given capture columns, which avoids casting the rest.
    """
    line, status = col("line_text"), col("status")
    raw_fields = {
        f"{name}_text": expr(f"get(fields, {name}_index)") for name in CAPTURE_COLUMNS
    }
    unquoted_fields = {
        field: expr(_UNQUOTE_TEMPLATE.format(field)) for field in raw_fields
    }
    typed_fields = {
        name: expr(_CAST_TEMPLATES[dtype].format(f"{name}_text"))
        for name, dtype in CAPTURE_TYPES.items()
    }
    status_expr = (
        when((line == "") | (line == col("header")), "skipped")
        .when(isnotnull("fault"), "rejected")
        .otherwise("accepted")
    )

    def parse_lines(lines: DataFrame) -> DataFrame:
        parsed_df = (
            with_headers(lines, path, _with_column_indexes)
            .withColumn("fields", _split_fields(line))
            .withColumns(raw_fields)
            .withColumns(unquoted_fields)
            .withColumns(typed_fields)
            .withColumn("fault", _rejection_reason())
            .withColumn("status", status_expr)
        )
        if only:
            return parsed_df.select(*PLACE, *only)
        return parsed_df.select(
            *PLACE,
            (line if keep_text else when(status == "rejected", line)).alias(
                "line_text"
            ),
            status,
            when(status == "rejected", col("fault")).alias("reason"),
            "price_index",
            col("captured_at_text").alias("captured_text"),
            *CAPTURE_COLUMNS,
        )

    numbered_df = number_lines(raw_df, path, parse_lines)
    if only:
        return numbered_df
    return numbered_df.withColumn(
        "status", when(col("line_no") == 1, "header").otherwise(status)
    )


def get_accepted_rows(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the line key, typed capture columns and ``extra_columns`` of accepted lines."""
    return lines.filter(col("status") == "accepted").select(
        *LINE_KEY, *CAPTURE_COLUMNS, *extra_columns
    )


def get_accepted_captures(lines: DataFrame) -> DataFrame:
    """Return accepted lines as a capture table, with the line key struct as ``row_id``."""
    return get_accepted_rows(lines).select(
        struct(*LINE_KEY).alias("row_id"), *CAPTURE_COLUMNS
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the line key, rejection reason and raw text of rejected lines."""
    return lines.filter(col("status") == "rejected").select(
        *LINE_KEY, "reason", "line_text"
    )


def replace_price_field(price: Column) -> Column:
    """Replace the price field of an accepted ``line_text`` with ``price``, preserving all other text."""

    def replace_field(field: Column, index: Column) -> Column:
        return when(index == col("price_index"), price.cast("string")).otherwise(field)

    return array_join(transform(_split_fields(col("line_text")), replace_field), ",")


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields. Splitting stops at invalid quoting, so the result may be partial."""
    regex_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def _with_column_indexes(headers: DataFrame) -> DataFrame:
    """Add the field count of ``header`` and the index of each known column (-1 if missing)."""
    unquoted_names = expr(
        f"transform(names, name -> {_UNQUOTE_TEMPLATE.format('name')})"
    )
    indexes = {
        f"{name}_index": expr(
            f"int(array_position(names, '{EXPORT_NAMES.get(name, name)}')) - 1"
        )
        for name in CAPTURE_COLUMNS
    }
    return (
        headers.withColumn("names", _split_fields(col("header")))
        .withColumn("names", unquoted_names)
        .withColumns({"n_fields": size("names"), **indexes})
        .drop("names")
    )


def _rejection_reason() -> Column:
    has_missing_key = " OR ".join(f"{name}_text IS NULL" for name in CAPTURE_KEY)
    has_cast_error = " OR ".join(
        f"({name}_text IS NOT NULL AND {name} IS NULL)" for name in CAPTURE_COLUMNS
    )
    return expr(f"""
        CASE WHEN size(fields) <> n_fields OR array_join(fields, ',') <> line_text THEN 'bad_shape'
             WHEN {has_missing_key} THEN 'missing_key'
             WHEN captured_at IS NULL THEN 'bad_time'
             WHEN {has_cast_error} THEN 'bad_number' END""")
