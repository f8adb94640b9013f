"""Generate a small marketplace dataset dominated by edge cases.

All data, including the malformed CSV lines, is synthetic. It covers key skew (one variant has a third
of the rows), duplicate timestamps and capture keys, nulls in any optional field, zero, negative and
huge prices, entities that change parents, a missing day, and an outage spanning a DST transition.
"""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from pricemend.schema import (
    CAPTURE_COLUMNS,
    CAPTURE_KEY,
    CAPTURE_TYPES,
    EXPORT_NAMES,
    FLAG_COLUMNS,
)

_ARROW_TYPES = {
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}
_LINE_TYPES = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
_TABLE_TYPES = {
    "price_history": {"row_id": "bigint", **CAPTURE_TYPES},
    "outage_rows": {"row_id": "bigint", **CAPTURE_TYPES},
    "capture_feed": {
        "message_id": "bigint",
        "sent_at": "timestamp_ntz",
        **CAPTURE_TYPES,
    },
    "score_log": {
        "score_id": "bigint",
        **{name: CAPTURE_TYPES[name] for name in (*CAPTURE_KEY, "cat_id", "price")},
        "is_anchor": "boolean",
        "global_score": "double",
        "product_score": "double",
    },
    "history_csv": _LINE_TYPES,
    "outage_csv": _LINE_TYPES,
}

_HISTORY_DAYS = (0, 1, 2, 5, 6, 7)
_OUTAGE_DAYS = (8, 9, 10)
_BRANDS = [
    "Acme",
    "acme",
    "Acme ",
    "",
    "rare",
    "unknown",
    "é",
    "é",
    "～",
    "\U0001f6d2",
]
_BAD_FIELDS = [
    "1e3",
    " 5",
    "+5",
    "1.5",
    "5.",
    ".5",
    "٥",
    "NaN",
    "9223372036854775808",
    '""',
]
_BAD_TIMES = [
    "2024-02-30 01:00:00",
    "2024-03-01",
    "2024-03-01 24:00:00",
    "2024-03-01 01:00:60",
]


def _make_capture(rng, day_offsets, n_variants=30):
    variant_id = 0 if rng.random() < 1 / 3 else int(rng.random() ** 2 * n_variants)
    item_id = variant_id // 2 + (rng.random() < 0.02)
    base_price = 1000 * (variant_id + 1)
    typical_price = (
        base_price
        if variant_id % 7 == 3
        else base_price + rng.choice([0, 0, 0, 37, 101, rng.randrange(300)])
    )
    anomalous_price = rng.choice([None, None, 0, -1, base_price * 100, 9_999_999_999])
    time_of_day = timedelta(
        hours=rng.choice([0, 2, 3, 23]),
        minutes=rng.choice([0, 30, 59]),
        microseconds=rng.choice([0, 0, 1, 59_999_999]),
    )
    attributes = {
        "price_before_discount": rng.choice([0, 0, base_price * 2, base_price // 2]),
        "promotion_id": rng.choice([0, 0, 0, -1, 7, 8]),
        "cat_id": item_id % 4 + (rng.random() < 0.05),
        "raw_discount": rng.choice([0.0, 12.5]),
        "show_discount": rng.choice([0.0, 13.0]),
        "stock": rng.choice([None, None, 5]),
        "normal_stock": None,
        "brand": rng.choice([*_BRANDS, f'"{rng.randrange(99)}", & co', "long " * 900]),
        "item_price_min": rng.choice([0, base_price, base_price * 3]),
        "item_price_max": base_price * 2,
        "review_rating": rng.randrange(51) / 10,
        "total_rating_count": rng.randrange(-1, 500),
        "cmt_count": rng.randrange(50),
        "shop_rating": rng.randrange(30, 51) / 10,
        "shop_response_rate": float(rng.randrange(101)),
        "shop_follower_count": rng.choice([-1, 0, 120, 5_000_000]),
        **{
            flag: rng.choice(["t", "t", "f", "T", "true", " t", ""])
            for flag in FLAG_COLUMNS
        },
    }
    return {
        "captured_at": datetime(2024, 3, 1)
        + timedelta(days=rng.choice(day_offsets))
        + time_of_day,
        "shop_id": item_id // 2 + (rng.random() < 0.02),
        "item_id": item_id,
        "model_id": variant_id,
        "price": (
            None
            if variant_id == 9
            else anomalous_price if rng.random() < 0.12 else typical_price
        ),
        **{
            name: None if rng.random() < 0.15 else value
            for name, value in attributes.items()
        },
    }


def _make_outage_row(rng):
    row = _make_capture(rng, _OUTAGE_DAYS, n_variants=50)
    if rng.random() < 0.25 and row["captured_at"] < datetime(2024, 3, 11):
        return row
    retained_columns = (
        CAPTURE_KEY if rng.random() < 0.9 else set(CAPTURE_COLUMNS) - {"price"}
    )
    return {name: row[name] for name in retained_columns}


def _make_feed(rng):
    deliveries = []
    for message_id in rng.sample(range(1000), 300):
        row = _make_capture(rng, (6, 7, 9, 12), n_variants=40)
        delay = timedelta(hours=rng.choice([0, 1, 1.001, 24]))
        message = {
            "message_id": message_id,
            "sent_at": row["captured_at"] + delay,
            **row,
        }
        deliveries += [message] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(deliveries)
    return deliveries


def _make_scored_row(rng):
    row = _make_capture(rng, (1, 2, 5, 9), n_variants=40)
    has_anchors = row["captured_at"].day != 3

    def sample_score():
        return (
            rng.choice([None, 0.0, -0.5]) if rng.random() < 0.15 else rng.uniform(6, 11)
        )

    return {
        **row,
        "price": None if rng.random() < 0.25 else row["price"],
        "is_anchor": rng.choice([has_anchors, False, False, None]),
        "global_score": sample_score(),
        "product_score": sample_score(),
    }


def _format_csv_field(rng, value):
    if value is None:
        return ""
    if isinstance(value, datetime):
        return (
            rng.choice(_BAD_TIMES)
            if rng.random() < 0.03
            else value.isoformat(rng.choice(" T"))
        )
    text = f"{value}.0" if isinstance(value, int) and rng.random() < 0.1 else str(value)
    if rng.random() < 0.004:
        return rng.choice(_BAD_FIELDS)
    if "," in text or '"' in text or rng.random() < 0.05:
        return '"' + text.replace('"', '""') + '"'
    return text


def _make_archive(rng, make_row):
    """Generate CSV archive lines. Some files lack the price, brand or a key column; the last has line number gaps."""
    lines = []
    for file_id, missing_column in (
        (9, None),
        (10, "price"),
        (11, "brand"),
        (-3, "shop_id"),
        (12, None),
    ):
        columns = [
            name for name in (*CAPTURE_COLUMNS, "fetch_ms") if name != missing_column
        ]
        rng.shuffle(columns)
        header = ",".join(EXPORT_NAMES.get(name, name) for name in columns)
        file_lines = [header]
        for _ in range(10 if missing_column == "shop_id" else 70):
            row = make_row()
            text = ",".join(_format_csv_field(rng, row.get(name)) for name in columns)
            malformed_lines = [
                "",
                header,
                text + ",",
                text[: len(text) // 2],
                text + '"',
                'a"b' + text,
            ]
            file_lines.append(
                rng.choice(malformed_lines) if rng.random() < 0.1 else text
            )
        step = 3 if file_id == 12 else 1
        lines += [
            {"file_id": file_id, "line_no": 1 + step * index, "line_text": text}
            for index, text in enumerate([*file_lines, ""])
        ]
    return lines


def build(seed=7):
    """Generate rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "price_history": [
            {"row_id": n, **_make_capture(rng, _HISTORY_DAYS)} for n in range(-5, 895)
        ],
        "outage_rows": [{"row_id": n, **_make_outage_row(rng)} for n in range(250)],
        "capture_feed": _make_feed(rng),
        "score_log": [{"score_id": n, **_make_scored_row(rng)} for n in range(450)],
        "history_csv": _make_archive(rng, lambda: _make_capture(rng, _HISTORY_DAYS)),
        "outage_csv": _make_archive(rng, lambda: _make_outage_row(rng)),
    }


def write(output_dir, tables):
    """Write each table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, column_types in _TABLE_TYPES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
