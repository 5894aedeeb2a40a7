"""Synthetic order data for tests, with deliberate data quality issues."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines
from tillroll.schema import RAW_COLUMNS

_RAW_FIELDS = [
    (name, pa.float64() if name == "price" else pa.string()) for name in RAW_COLUMNS
]
ARROW_SCHEMAS = {
    "order_lines": pa.schema(_RAW_FIELDS),
    "order_deliveries": pa.schema([("delivery_date", pa.date32()), *_RAW_FIELDS]),
    "order_csv_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "order_messages": pa.schema(
        {
            "message_id": pa.int64(),
            "received_at": pa.timestamp("us"),
            "payload": pa.string(),
        }
    ),
}

HEADER = ",".join(RAW_COLUMNS)
# A CSV export with one example of each issue that cleaning handles.
EDGE_CASE_CSV = f"""{HEADER}
2020-04-20 10:15:00 UTC,o1,p1,c1,electronics.tablet,acme,100.0,u1
2020-04-20 10:15:00 UTC,o1,p1,c1,electronics.tablet,acme,100.0,u1
2020-04-20 10:15:00,o1,p1,c1,electronics.tablet,acme,100.0,u1
2020-04-30 23:59:59 UTC,o2,p2,c2," Electronics.Audio.Headphone "," ACME ",50.0,u2
2020-05-01 00:00:00 UTC,o3,p3,,,,20.0,u3
2020-05-02 08:00:00 UTC,o4,p4,c3,furniture,bolt,,u1
2020-05-02 08:00:00 UTC,o5,p4,c3,furniture,bolt,30.0,
2020-05-02 08:00:00 UTC,o6,p4,c3,furniture,bolt,abc,u1
2020-05-02 08:00:00 UTC,o7,p4,c3,furniture,bolt,NaN,u1
2020-05-02 08:00:00 UTC,o8,p4,c3,furniture,bolt,0,u1
2020-05-02 08:00:00 UTC,o9,p4,c3,furniture,bolt,-5.0,u1
2020-05-03 09:00:00 UTC,o10,p4,c3,furniture,bolt,0,u2
2020-05-03 09:00:00 UTC,o10,p4,c3,furniture,bolt,40.0,u2
not a time,o11,p5,c4,kids.toys,bolt,10.0,u3
2020-6-5 1:2:3 UTC,o12,p5,c4,kids.toys,cora,10.0,u3
2020-06-06 10:00:00 UTC,,p5,c4,kids.toys,cora,30.0,u4
2020-06-06 10:00:00 UTC,,p5,c4,kids.toys,cora,30.0,u4
2020-06-07 10:00:00 UTC,o13,p6
"""

# The last two brands sort differently by code point than by UTF-16 code unit.
_BRANDS = [
    "acme",
    "acme",
    " ACME ",
    "Bolt",
    "bolt",
    "\tbolt",
    "Ёлка",
    "ёлка",
    "  ",
    "Unknown",
    None,
    "ｚ",
    "😀",
]
_CATEGORY_PATHS = [
    "toys.blocks",
    "Toys.Blocks ",
    "toys",
    "toys..",
    "home.light.bulb",
    ".home",
    "a..b",
    "x/y",
    " ",
    None,
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01",
]
_EXTREME_TIMESTAMPS = [
    "1970-01-01 00:00:00 UTC",
    "1969-12-31 23:59:59 UTC",
    "9999-12-31 10:00:00",
    "1582-10-10 00:00:00",
]


def line(**values: object) -> dict:
    """Build a raw order line from valid defaults, overridden by ``values``."""
    return {
        "event_time": "2024-03-01 12:00:00 UTC",
        "order_id": "o1",
        "product_id": "p1",
        "category_id": "1",
        "category_code": "toys.blocks",
        "brand": "acme",
        "price": 10.0,
        "user_id": "u1",
        **values,
    }


def message(
    message_id: int, received_at: str = "2024-03-01 12:00:05", **values: object
) -> dict:
    """Build a message row with ``line(**values)`` as its JSON payload."""
    payload = json.dumps(line(**values))
    return {
        "message_id": message_id,
        "received_at": datetime.fromisoformat(received_at),
        "payload": payload,
    }


def make_df(
    spark: SparkSession, rows: list[dict], table: str = "order_lines"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]))


def columns(spark: SparkSession, **values: list) -> DataFrame:
    return spark.createDataFrame(pa.table(values))


def make_clean_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_lines(make_df(spark, rows))


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, ARROW_SCHEMAS[table]), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write each table under ``data_dir`` as two Parquet part files. Omitted tables are written empty."""
    for table in ARROW_SCHEMAS:
        for part in range(2):
            write_rows(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
                table,
                rows.get(table, [])[part::2],
            )
    return str(data_dir)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all four tables, sampling one small pool so duplicates and conflicts are frequent."""
    rng = random.Random(seed)
    pool = [
        row for order_number in range(150) for row in _random_order(rng, order_number)
    ]

    def sample_rows(n: int) -> list[dict]:
        return [
            _random_duplicate(rng, pool[0] if rng.random() < 0.2 else rng.choice(pool))
            for _ in range(n)
        ]

    return {
        "order_lines": sample_rows(700),
        "order_deliveries": [
            {"delivery_date": date(2024, 11, rng.choice([4, 11, 18])), **row}
            for row in sample_rows(300)
        ],
        "order_messages": _to_receipts(rng, sample_rows(400)),
        "order_csv_lines": _to_csv_lines(rng, sample_rows(200)),
    }


def _random_order(rng: random.Random, order_number: int) -> list[dict]:
    # These time ranges cover a month boundary and a DST gap in the `strained` session's time zone.
    start_time = rng.choice(
        [datetime(2024, 2, 29, 21), datetime(2024, 3, 6, 21), datetime(2024, 10, 5, 22)]
    )
    ts = start_time + timedelta(minutes=10 * rng.randrange(36))
    unpadded = f" {ts.year}-{ts.month}-{ts.day}  {ts.hour}:{ts.minute}:0.5"
    event_time = rng.choices(
        [
            f"{ts} UTC",
            unpadded,
            rng.choice(_MALFORMED_TIMESTAMPS),
            rng.choice(_EXTREME_TIMESTAMPS),
        ],
        [16, 2, 2, 1],
    )[0]
    order = {
        "event_time": event_time,
        "order_id": rng.choices([f"o{order_number}", "o0", None], [16, 2, 1])[0],
        "user_id": rng.choices(
            ["shared", f"u{rng.randrange(25)}", rng.choice([None, "", " "])], [6, 12, 2]
        )[0],
    }
    products = rng.sample(
        [None, *(f"p{product}" for product in range(9))], rng.randint(1, 5)
    )
    return [
        {**order, "product_id": product, **_random_details(rng)} for product in products
    ]


def _random_details(rng: random.Random) -> dict:
    prices = [
        rng.randrange(1, 9000) / 100,
        rng.choice([5.0, 10.0]),
        rng.choice([None, math.nan, 0.0, -3.0, 9e5]),
    ]
    return {
        "category_id": rng.choice(["1", "02", None]),
        "category_code": (
            rng.choice(_CATEGORY_PATHS)
            if rng.random() < 0.97
            else f"rare.{rng.randrange(1000)}"
        ),
        "brand": (
            rng.choice(_BRANDS)
            if rng.random() < 0.97
            else f'rare, "{rng.randrange(1000)}"'
        ),
        "price": rng.choices(prices, [5, 4, 1])[0],
    }


def _random_duplicate(rng: random.Random, row: dict) -> dict:
    return {**row, **_random_details(rng)} if rng.random() < 0.3 else row


def _to_receipts(rng: random.Random, rows: list[dict]) -> list[dict]:
    messages = []
    for message_id, row in enumerate(rows):
        valid_json = json.dumps(row).replace("NaN", '"NaN"')
        malformed = rng.choice(
            [
                None,
                "",
                "null",
                "7",
                f"[{valid_json}]",
                valid_json[:-5],
                f"{valid_json} x",
                valid_json * 2,
                "{}",
            ]
        )
        received_at = datetime(2024, 3, 6, 21) + timedelta(
            minutes=10 * rng.randrange(50)
        )
        payload = valid_json if rng.random() < 0.9 else malformed
        messages += [
            {"message_id": message_id, "received_at": received_at, "payload": payload}
        ] * rng.choice([1, 1, 3])
    rng.shuffle(messages)
    return messages


def _to_csv_lines(rng: random.Random, rows: list[dict]) -> list[dict]:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("nan", "NaN")
        return (
            '"' + text.replace('"', '\\"') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    lines_by_file = {
        "a.csv": [HEADER],
        "_b c.csv": ["", " \t", "Time,Order"],
        "header-only.csv": [HEADER],
    }
    for row in rows:
        fields = [format_field(row[name]) for name in RAW_COLUMNS]
        if rng.random() < 0.2:
            fields[6] = rng.choice(
                ["free", '"24,90"', "12f", " 7.5 ", "+1e2", "0x1.8p3", " ", "-Inf"]
            )
        csv_line = ",".join(fields)
        malformed = rng.choice(
            ["", "  ", HEADER, f"{csv_line},extra,", ",".join(fields[:7]), ",,,"]
        )
        lines_by_file[rng.choice(["a.csv", "_b c.csv"])].append(
            csv_line if rng.random() < 0.85 else malformed
        )
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
