"""Small test tables with edge-case rows. All keys, text and amounts are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from patronlens.schema import (
    CHANGE_SCHEMA,
    LINE_SCHEMA,
    ORDER_SCHEMA,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
)

NAN = float("nan")
HOT_KEY = "walk-in"
CSV_HEADER = ",".join(SNAPSHOT_COLUMNS)

SCHEMAS = {
    "customer_snapshot": to_arrow_schema(SNAPSHOT_SCHEMA),
    "order_log": to_arrow_schema(ORDER_SCHEMA),
    "snapshot_changes": to_arrow_schema(CHANGE_SCHEMA),
    "export_lines": to_arrow_schema(LINE_SCHEMA),
    "segment_rules": pa.schema(
        {
            "rule_id": pa.int64(),
            "rule_set": pa.string(),
            "rule_order": pa.int32(),
            "code_pattern": pa.string(),
            "segment_name": pa.string(),
        }
    ),
    "campaigns": pa.schema(
        {
            "campaign_id": pa.int64(),
            "segments": pa.list_(pa.string()),
            "min_spend": pa.float64(),
            "category_words": pa.string(),
            "contact_percent": pa.int32(),
            "starts_on": pa.date32(),
            "ends_on": pa.date32(),
        }
    ),
    "orders": pa.schema(
        {
            "o_custkey": pa.int64(),
            "o_totalprice": pa.float64(),
            "o_orderdate": pa.timestamp("us"),
        }
    ),
}

# A 13-row customer snapshot, small enough to compute the expected scores by hand.
SHOP_ROWS = [
    (
        "c01",
        "app",
        "2020-01-06",
        "2021-05-30",
        9.0,
        3.0,
        900.0,
        300.0,
        "[KADIN, ERKEK]",
    ),
    ("c02", "web", "2021-05-01", "2021-05-28", 1.0, 1.0, 40.0, 50.0, "[AKTIFCOCUK]"),
    ("c03", "app", "2019-06-03", "2021-05-20", 6.0, 2.0, 150.0, 100.0, "[KADIN]"),
    ("c04", "web", "2020-09-14", "2021-04-30", 1.0, 1.0, 60.0, 70.0, "[]"),
    ("c05", "store", "2020-03-02", "2021-04-01", 2.0, 2.0, 210.0, 190.0, "[ERKEK]"),
    ("c06", "app", "2019-11-11", "2021-03-01", 5.0, 2.0, 500.0, 220.0, None),
    ("c07", "web", "2020-06-01", "2021-02-01", 2.0, 1.0, 120.0, 60.0, "[COCUK]"),
    ("c08", "store", "2018-05-07", "2020-12-01", 10.0, 5.0, 1000.0, 650.0, "[ERKEK]"),
    ("c09", None, "2020-02-03", "2020-10-01", 3.0, 3.0, 330.0, 280.0, "[ERKEK, COCUK]"),
    ("c10", "web", "2020-08-01", "2020-08-01", 1.0, 0.0, 35.0, 0.0, "[erkek]"),
    ("c11", "app", "2019-12-02", "2020-07-01", 2.0, 1.0, 200.0, 100.0, "[KADIN]"),
    ("c11", "web", "2019-10-07", "2020-06-01", 1.0, 1.0, 80.0, 90.0, "[COCUK]"),
    ("c12", "app", "2021-01-04", "2021-05-31", 1.0, 1.0, 0.0, 0.0, "[KADIN]"),
]

_EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "#1",
    "a,b",
    'say "a"',
    "two\nlines",
    "K01",
    "k01 ",
    "İ",
    "Ａ",
    "\U0001f600",
    "\\",
]
_CHANNELS = ["app"] * 6 + ["web"] * 3 + ["Web", "web ", "mağaza", "", None]
_CATEGORIES = [
    *(
        "[KADIN]",
        "[KADIN, ERKEK]",
        "[COCUKSPOR]",
        "[ERKEK, SPOR]",
        "[KADINCANTA, KADIN, KADIN]",
        "[kadin]",
        "[]",
    ),
    *(
        "",
        None,
        ' ["A\\", B\\"]\t',
        "[A,\r\nB\r, \n]",
        "[ÇOCUK, ÇOCUK]",
        "A.C, ,,x  y",
        "[" + "SPOR, " * 2000 + "]",
    ),
]
# Midnight on 2022-09-11 falls in a DST gap in the test session's time zone.
_EDGE_CASE_DATES = [
    *(
        None,
        "",
        "unknown",
        "2022-02-30",
        "2022-5-7",
        "2022-05-07T10:00:00",
        "2022-05-07\n",
        " 2022-05-07",
    ),
    *(
        "2022-05-07 24:00:00",
        "2022-05-07 10:00",
        "0000-01-01",
        "٢٠٢٢-٠٥-٠٧",
        "2022-09-11",
        "2022-09-11 00:30:00",
    ),
]


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    schemas = {
        "customer_snapshot": SNAPSHOT_SCHEMA,
        "order_log": ORDER_SCHEMA,
        "snapshot_changes": CHANGE_SCHEMA,
        "export_lines": LINE_SCHEMA,
    }
    return spark.createDataFrame(_to_arrow_table(name, rows), schemas[name])


def write_table(path: Path, name: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), path)


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Tables not in ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate skewed tables where a third of the rows share a hot key and about one value in five is an edge case."""
    rng = random.Random(seed)
    keys = (
        [f"k{i:02}" for i in range(60)]
        + [f"{i:x}{i}" for i in range(60)]
        + _EDGE_CASE_KEYS
    )

    def random_key() -> str | None:
        return HOT_KEY if rng.random() < 1 / 3 else rng.choice(keys)

    snapshot = [_record(rng, key) for key in keys] + [
        _record(rng, random_key()) for _ in range(90)
    ]
    snapshot += [_record(rng, HOT_KEY)] * 40 + rng.sample(snapshot, 15)
    return {
        "customer_snapshot": snapshot,
        "order_log": _add_duplicates(
            rng,
            [_random_order(rng, i, random_key()) for i in range(500)]
            + _edge_case_orders(),
        ),
        "snapshot_changes": _add_duplicates(
            rng,
            [_random_change(rng, i, random_key()) for i in rng.sample(range(900), 150)],
        ),
        "export_lines": _generate_csv_lines(
            rng, [_record(rng, random_key()) for _ in range(160)]
        ),
        "orders": [
            (
                rng.choice([None, *range(-3, 40)]),
                _random_amount(rng),
                rng.choice([None, *[_random_timestamp(rng, 2023)] * 5]),
            )
            for _ in range(120)
        ],
        "segment_rules": [
            (5, "a", 2, "[1-5][1-5]", "rest"),
            (9, "a", 1, "[45][3-5]", "second"),
            (3, "a", 1, "5[1-24-5]", "first"),
            (1, "A", 0, "33", ""),
            (2, "", 0, "6[1-5]", "never"),
        ],
        "campaigns": [
            (
                1,
                ["champions", "hibernating", "champions"],
                None,
                None,
                50,
                date(2023, 7, 1),
                date(2023, 9, 3),
            ),
            (
                2,
                ["hibernating", "at_risk", None],
                NAN,
                "ERKEK||COCUK",
                1,
                date(2023, 9, 3),
                date(2023, 12, 31),
            ),
            (3, [], None, None, 100, date(2023, 7, 1), date(2024, 7, 1)),
            (
                4,
                ["champions", "loyal_customers"],
                250.0,
                "KADIN|A.C| SPOR",
                34,
                date(2024, 1, 1),
                date(2024, 6, 1),
            ),
            (
                5,
                ["champions", "Hibernating"],
                None,
                "",
                100,
                date(2024, 1, 1),
                date(2024, 1, 1),
            ),
            (
                -6,
                ["at_risk", "hibernating"],
                -1.0,
                None,
                100,
                date(2024, 2, 1),
                date(2024, 1, 1),
            ),
        ],
    }


def _to_arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows],
        SCHEMAS[name],
    )


def _random_timestamp(rng: random.Random, year: int, days: int = 360) -> datetime:
    return datetime(year, 7, 1) + timedelta(
        days=rng.randrange(days), hours=rng.choice([0, 0, 9, 23])
    )


def _random_amount(rng: random.Random) -> float | None:
    edge_case = rng.choice(
        [None, NAN, 0.0, -0.0, -20.5, 125.0, 125.0, 0.1, 0.2, 98765.43]
    )
    return edge_case if rng.random() < 0.2 else rng.randrange(1, 40000) / 100


def _record(rng: random.Random, key: str | None) -> tuple:
    def random_date_string(timestamp: datetime) -> str | None:
        return (
            rng.choice(_EDGE_CASE_DATES)
            if rng.random() < 0.1
            else str(timestamp).removesuffix(" 00:00:00")
        )

    def random_order_count() -> float | None:
        return (
            rng.choice([None, NAN, -1.0, 2.5, 300.0])
            if rng.random() < 0.08
            else float(rng.randrange(5))
        )

    dates = sorted(_random_timestamp(rng, 2021, 720) for _ in range(2))
    measures = (
        random_order_count(),
        random_order_count(),
        _random_amount(rng),
        _random_amount(rng),
    )
    return (
        key,
        rng.choice(_CHANNELS),
        *map(random_date_string, dates),
        *measures,
        rng.choice(_CATEGORIES),
    )


def _random_order(rng: random.Random, order_id: int, key: str | None) -> tuple:
    ordered_at = _random_timestamp(rng, 2023, 450)
    ordered_at += timedelta(
        days=31 if ordered_at.month == 11 else 0
    )  # Leave one month with no orders
    delay = timedelta(hours=rng.choice([0, 1, 72, 73, 700]))
    categories = rng.choice(
        [None, [], ["KADIN"], ["b", None, "B", "b"], [""], [" x", "Ａ", "\U0001f600"]]
    )
    return (
        order_id,
        key,
        rng.choice(_CHANNELS),
        rng.random() < 0.6,
        ordered_at,
        ordered_at + delay,
        _random_amount(rng),
        categories,
    )


def _edge_case_orders() -> list[tuple]:
    """Return orders with gaps of exactly 90 days and 90 days plus 1 microsecond, and a latest order with a null key."""
    start = datetime(2023, 9, 3, 0, 30)
    gap = timedelta(days=90)
    events = [
        ("new", start),
        ("new", start + gap),
        ("new", start + 2 * gap + timedelta(microseconds=1)),
    ]
    events.append((None, datetime(2024, 10, 5, 12)))
    return [
        (1000 + i, key, "app", True, ts, ts, 10.0, ["SPOR"])
        for i, (key, ts) in enumerate(events)
    ]


def _random_change(rng: random.Random, change_id: int, key: str | None) -> tuple:
    operation = rng.choice(["upsert"] * 6 + ["delete", "delete", "touch", "UPSERT"])
    changed_at = _random_timestamp(rng, 2023, 3) - timedelta(
        days=rng.choice([0, 0, 0, 200])
    )
    return (
        change_id,
        operation,
        changed_at,
        changed_at + timedelta(days=rng.randrange(30)),
        *_record(rng, key),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * 30
    rng.shuffle(rows)
    return rows


def _generate_csv_lines(rng: random.Random, records: list[tuple]) -> list[tuple]:
    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ").replace("\r", " ")
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.2
            else text
        )

    def format_line(values) -> str:
        return ",".join(map(format_field, values))

    # Deliberately malformed lines, plus valid lines that look malformed.
    edge_case_lines = [
        *(
            "",
            " ",
            CSV_HEADER,
            ",,,,,,,,",
            '"","","","","","","","",""',
            "a,b",
            ",,,,,,,,,",
        ),
        *(
            'a,"open,,,,,,,',
            '"a"b,,,,,,,,',
            'a"b,,,,,,,,x"',
            'a,,,,,,,,""""',
            'a,,,,,,,,"""',
        ),
        *("a,,,,1e3,,,,", "a,,,,.5,,,,", "a,,,, 1,,,,", "a,,,,-0,007,,,"),
        *(
            "a,,2022-02-30,,x,,,,",
            "a,,2022-02-30,,,,,,",
            "\ufeffa,,,,,,,,",
            'a,,,,,,,,"' + 'x""' * 20000 + '"',
        ),
    ]
    extra_column_rows = [(i, *row, None, 10**18) for i, row in enumerate(records[130:])]
    files = {
        "plain.csv": [CSV_HEADER, *map(format_line, records[:90]), *edge_case_lines],
        "reversed.csv": [
            "\ufeff" + format_line(SNAPSHOT_COLUMNS[::-1]),
            *(format_line(row[::-1]) for row in records[90:130]),
        ],
        "extra.csv": [
            f"store,{CSV_HEADER},,store",
            *map(format_line, extra_column_rows),
        ],
        "twice.csv": [f"{CSV_HEADER},master_id", "a,,,,,,,,,a", ""],
        "lacking.csv": [CSV_HEADER.partition(",")[2], ",,,,,,,"],
        "open.csv": ['"' + CSV_HEADER, ",,,,,,,,"],
        "blank.csv": ["", CSV_HEADER],
        "bare.csv": [CSV_HEADER],
    }
    lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [*lines, ("headless.csv", 2, ",,,,,,,,")]
