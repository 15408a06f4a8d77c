"""Small test extracts. All names, numbers and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright.sources.schemas import SOURCE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MALFORMED_KEYS = [
    "",
    "  ",
    "N/A",
    "K-7",
    "7.0",
    "7e0",
    "4294967303",
    "９９",
    "+",
    "1 2",
    " 7",
]
UNPARSEABLE_QUANTITIES = [None, "", "TBC", "12 pcs", "12,50", "1e", "."]

EDGE_CASE_PERIODS = [
    ("2022-12", 4, date(2022, 1, 3), date(2023, 1, 2)),
    ("2023-01", 1, date(2023, 1, 2), date(2023, 3, 12)),
    ("2023-02", 2, date(2023, 3, 12), date(2023, 8, 1)),
    ("2023-12", 4, date(2023, 8, 20), date(2024, 1, 1)),
    ("2023-13", None, date(2023, 11, 1), date(2024, 1, 1)),
    ("2023-14", 4, date(2023, 11, 1), date(2024, 2, 1)),
    ("2024-01", 1, date(2024, 1, 1), date(2024, 5, 27)),
    ("2024-06", 2, date(2024, 5, 27), date(2024, 7, 1)),
    ("2024-07", 3, date(2024, 7, 1), date(2024, 11, 3)),
    ("2024-13", 4, date(2025, 1, 6), date(2024, 12, 30)),
    ("2024-14", 4, date(2024, 12, 30), date(2024, 12, 30)),
    ("2025-01", 1, date(2024, 11, 3), date(2100, 1, 1)),
    ("no/begin", 1, None, date(2023, 6, 1)),
    ("no end", 1, date(2022, 6, 1), None),
]


def write_extract(folder: Path, **tables: list[tuple]) -> str:
    """Write all twelve source tables and return the directory. Tables not provided are written empty."""
    for table in SOURCE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SOURCE_SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_release(
    key,
    line="1",
    quantity="10",
    shipped="0",
    *,
    ship=None,
    due=None,
    saved="2024-01-01",
) -> tuple:
    """Build a ``sales_release`` row, parsing its dates from ISO strings."""
    ship_date, due_date, update_date = (
        value and datetime.fromisoformat(value) for value in (ship, due, saved)
    )
    return key, ship_date, due_date, line, quantity, shipped, update_date


def make_order(
    key,
    customer=1,
    placed="2023-01-01",
    *,
    po_no=None,
    note=None,
    status=None,
    user=None,
    po_type=None,
) -> tuple:
    """Build a ``sales_po`` row."""
    return (
        key,
        f"SO{key}",
        placed and datetime.fromisoformat(placed),
        po_no,
        note,
        status,
        user,
        po_type,
        customer,
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate skewed tables with nulls, duplicates and malformed values.

    One line, order, product, customer, shipment and ship date each account for about a third of the rows.
    """
    rng = random.Random(seed)

    def maybe_null(value, null_rate=0.08):
        return None if rng.random() < null_rate else value

    def format_key(key_id: int) -> str:
        return rng.choice(
            ["{}"] * 6 + [" {}", "{}  ", "\t{}\x7f", "{:+}", "{:012}"]
        ).format(key_id)

    def make_primary_keys(ids) -> list[str]:
        return [format_key(key_id) for key_id in ids] + rng.sample(MALFORMED_KEYS, 3)

    def random_fk(ids, hot_key=None) -> str | None:
        if hot_key is not None and rng.random() < 0.33:
            return format_key(hot_key)
        if rng.random() < 0.1:
            return rng.choice([None, "999999", *MALFORMED_KEYS])
        return format_key(rng.choice(ids))

    def random_ts(start=datetime(2022, 1, 1), days=1150) -> datetime:
        if rng.random() < 0.15:
            boundary = rng.choice([period[2] for period in EDGE_CASE_PERIODS[:-2]])
            return datetime(boundary.year, boundary.month, boundary.day) - timedelta(
                microseconds=rng.choice([0, 1])
            )
        return start + timedelta(
            days=rng.randrange(days), minutes=rng.choice([0, 0, 150, 1439])
        )

    def random_quantity() -> str | None:
        if rng.random() < 0.08:
            return rng.choice(UNPARSEABLE_QUANTITIES)
        value = rng.choice([0, 0, 0.25, 2.5, 10, 12, 12, 12, 40, 100, -5, 5000])
        return rng.choice(["{}", "{:.3f}", " {:+} ", "{:.4E}", "\x7f{}\n"]).format(
            value
        )

    def with_duplicates(rows: list[tuple], fraction=0.1) -> list[tuple]:
        rows = rows + rng.choices(rows, k=int(len(rows) * fraction))
        return rng.sample(rows, len(rows))

    edge_ids = [0, -3, 2**31 - 1, -(2**31)]
    parts = [*range(1, 12), *edge_ids]
    orders = [*range(1, 40), *edge_ids]
    lines = [*range(1, 220), *edge_ids]
    releases = [*range(1, 500), *range(2**21, 2**21 + 40), *edge_ids]
    shippers = [*range(1, 260), *edge_ids]
    customers = [*range(1, 9), 2**40]

    release_rows = []
    for index, key in enumerate(make_primary_keys(releases)):
        row, update_date = None, random_ts()
        for _ in range(200 if index == 5 else rng.choice([1, 1, 1, 2, 3])):
            if row is None or rng.random() < 0.7:
                ship_date = datetime(2023, 12, 1)
                if rng.random() >= 0.3:
                    ship_date = rng.choice([random_ts()] * 30 + [datetime(1970, 1, 1)])
                due_date = rng.choice(
                    [random_ts()] * 20
                    + [random_ts(datetime(2024, 9, 20), 150)] * 9
                    + [datetime(2099, 12, 31)]
                )
                ordered = random_quantity()
                shipped = rng.choice([ordered, ordered, random_quantity(), "0"])
                row = (
                    key,
                    maybe_null(ship_date),
                    maybe_null(due_date),
                    random_fk(lines, hot_key=1),
                    ordered,
                    shipped,
                )
            update_date += timedelta(hours=rng.randrange(1, 200))
            release_rows.append((*row, update_date))

    return {
        "sales_release": with_duplicates(release_rows) + release_rows[:1] * 60,
        "sales_po_line": with_duplicates(
            [
                (
                    key,
                    random_fk(orders, hot_key=2),
                    random_fk(parts + [77, 78], hot_key=3),
                )
                for key in make_primary_keys(lines)
            ],
            0.03,
        ),
        "sales_po": with_duplicates(
            [
                (
                    key,
                    maybe_null(f"SO-{index}"),
                    maybe_null(random_ts(days=900)),
                    rng.choice(
                        [
                            None,
                            "",
                            "TBD",
                            "po-17",
                            " PO 17",
                            "P.O.17",
                            "é17",
                            "17",
                            f"REQ {index}",
                        ]
                    ),
                    rng.choice(
                        [None, "", "  ", 'say "when",\r\nthen go', "Größe 𝟗" * 500]
                    ),
                    random_fk([1, 2, 3]),
                    maybe_null(rng.choice([1, 2, 3, 4, 99])),
                    maybe_null(rng.choice([1, 2, 3, 99])),
                    maybe_null(
                        1 if rng.random() < 0.33 else rng.choice([*customers, 404])
                    ),
                )
                for index, key in enumerate(make_primary_keys(orders))
            ],
            0.06,
        ),
        "sales_price": with_duplicates(
            [
                (
                    random_fk(lines),
                    maybe_null(rng.choice([0.0, 0.5, 1.25, 7.0, 19.75, 120.0])),
                    maybe_null(
                        rng.choice(
                            [
                                date(2021, 1, 1),
                                date(2023, 12, 1),
                                date(2024, 7, 1),
                                random_ts().date(),
                            ]
                        )
                    ),
                )
                for _ in range(330)
            ]
            + [("1", 3.0, date(2022, 5, 1)), ("001", 4.5, date(2024, 8, 1))]
        ),
        "sales_shipper": with_duplicates(
            [
                (key, maybe_null(rng.choice([0.0, -12.5, 30.0, 55.25, 410.0])))
                for key in make_primary_keys(shippers)
            ]
        ),
        "sales_shipper_line": with_duplicates(
            [
                (
                    random_fk(shippers, hot_key=4 if n < 40 else None),
                    random_fk(releases),
                )
                for n in range(330)
            ]
            + [("5", format_key(release_id)) for release_id in releases[::4]]
        ),
        "part_master": [
            (
                key,
                maybe_null(rng.choice(["PN-1", " pn-1", "PN-2", "pñ-3", "PÑ-3", ""])),
                maybe_null('Lever, Ø47 "long"'),
                maybe_null(rng.choice(["A", "b ", "B", "Z", "AA", "ä", ""])),
            )
            for key in make_primary_keys(parts)
        ],
        "customer_address": with_duplicates(
            [
                (
                    maybe_null(rng.choice(customers[1:])),
                    maybe_null(rng.choice(["DOCK 1", "dock1 ", "HQ", ""])),
                )
                for _ in range(14)
            ]
            + [(1, "PLANT"), (1, "plant")]
        ),
        "fiscal_period": EDGE_CASE_PERIODS,
        "erp_user": [
            (1, "Ada", "Park"),
            (2, "Ada", "Park"),
            (3, "", " Núñez"),
            (4, None, "Lee"),
        ],
        "sales_po_status": [
            ("1", "Closed"),
            (" +02", "closed "),
            ("3", None),
            ("N/A", "Lost"),
        ],
        "sales_po_type": [(1, "Spot"), (2, "Blanket"), (3, None), (4, "Unused")],
    }
