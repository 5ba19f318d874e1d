"""Helpers for building small test stores. All names, addresses and sales are synthetic."""

import pathlib
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.schemas import SCHEMAS

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "Blue",
    "blue",
    " Blue\t ",
    "BLUE  moon",
    "blue\r\nmoon",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "line\nfeed",
    "carriage\rreturn",
    "a|b",
    "Écho",
    "Écho",
    "ｿ",
    "🎵",
]

# Deliberately malformed uploads, plus valid boundary cases for each validation rule.
EDGE_CASE_UPLOADS = [
    None,
    "",
    ",,,",
    "invoice_id,customer_id,invoice_date,total",
    "1,2,2025-10-01",
    "1,2,2025-10-01,1,98",
    "1,2,2025-10-01,1.98",
    "001, 2 , 2025-10-01T23:59:59 , -0.5 ",
    "1,2,2025-10-01,$1.98",
    "2,,,",
    "3,2,2025-10-01,1.98\n",
    "\t3,2,2025-10-01,1",
    "٣,2,2025-10-01,1",
    "-3,2,2025-10-01,1",
    "3,x,never,much",
    "999999999999999999,0,0001-01-01,9999999999.99",
    "1000000000000000000,2,2025-10-01,1",
    "4,2,0000-01-01,1",
    "4,2,2025-02-29,1",
    "5,2,2024-02-29 00:00:00,1",
    "4,2,2025-10-01 24:00:00,1",
    "4,2,2025-10-01 23:59:60,1",
    "4,2,2025-10-01 10:00,1",
    "4,2,2025-1-1,1",
    "6,2,1582-10-10,1",
    "7,2,2024-03-10 00:30:00,1",
    "4,2,2025-10-01,1e2",
    "4,2,2025-10-01,1.999",
    "4,2,2025-10-01,.5",
    "4,2,2025-10-01,1.",
    "4,2,2025-10-01,12345678901",
]


def write_table(path: pathlib.Path, table_name: str, rows: list) -> None:
    """Write rows (dicts or tuples of the leading columns) to Parquet. Decimals may be strings."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    columns = [
        [_typed(record.get(f.name), f.type) for record in records] for f in schema
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns, schema=schema), path)


def write_store(store_dir: pathlib.Path, **tables: list) -> str:
    for name in SCHEMAS:
        write_table(store_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(store_dir)


def make_edge_case_tables(seed: int, n_lines: int = 2400) -> dict[str, list]:
    """Generate tables with nulls, orphaned keys, ties, refunds, edge-case text and 64-bit IDs.

    Foreign keys are skewed: about a third of the references to each table use one hot key.
    """
    rng = random.Random(seed)

    def random_ids(count: int) -> list[int]:
        offsets = (0, -count * 4, 2**32, 2**62)
        return [rng.choice(offsets) + n for n in rng.sample(range(count * 3), count)]

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_fk(parent_ids: list[int]) -> int | None:
        draw = rng.random()
        return maybe_null(
            parent_ids[0]
            if draw < 1 / 3
            else 2**40 if draw > 0.95 else rng.choice(parent_ids)
        )

    def random_text() -> str | None:
        return maybe_null(rng.choice(EDGE_CASE_TEXTS))

    def random_price() -> str | None:
        return maybe_null(
            rng.choices(["0.99", "1.00", "0.00", "-0.50", "7.77"], [12, 4, 1, 1, 1])[0]
        )

    def random_quantity() -> int | None:
        return maybe_null(rng.choices([1, 2, 0, -1, 50], [40, 4, 2, 6, 1])[0])

    def random_timestamp() -> datetime | None:
        day = rng.choice(
            [
                datetime(2024, 3, 10),
                datetime(2023, 12, 31, 23),
                datetime(2020, 2, 1) + timedelta(days=rng.randrange(60)),
                datetime(2023, 9, 1) + timedelta(days=rng.randrange(240)),
                datetime(2023, 9, 1) + timedelta(days=rng.randrange(240)),
            ]
        )
        return maybe_null(
            day
            + timedelta(minutes=30 * rng.randrange(12), microseconds=rng.randrange(2))
        )

    artists = random_ids(14)
    albums = random_ids(40)
    genres = random_ids(9)
    media_types = random_ids(4)
    employees = random_ids(25)
    customers = random_ids(40)
    tracks = random_ids(max(3, n_lines // 12))
    invoices = random_ids(max(3, n_lines // 6))
    lines = random_ids(n_lines)

    def random_line_values() -> tuple:
        return random_fk(invoices), random_fk(tracks), random_price(), random_quantity()

    changed_ids = [*rng.sample(lines, n_lines // 20), *range(2**50, 2**50 + 20)]
    changes = []
    for change_id in random_ids(n_lines // 8):
        operation = rng.choice(["insert", "update", "update", "delete"])
        changed_at = datetime(2025, 10, rng.randint(1, 31))
        changes.append(
            (
                change_id,
                rng.choice(changed_ids),
                operation,
                changed_at,
                *random_line_values(),
            )
        )
    changes += rng.choices(changes, k=len(changes) // 3)
    rng.shuffle(changes)

    countries = [
        "USA",
        "usa",
        "USA ",
        "",
        "Canada",
        "Chile",
        "India",
        "France",
        "Japan",
        None,
    ]
    return {
        "artists": [(i, random_text()) for i in artists],
        "albums": [(i, random_text(), random_fk(artists)) for i in albums],
        "genres": list(
            zip(genres, ["Pop", "Pop", "pop", None, "", "a,b", "Écho", "B", "b"])
        ),
        "media_types": list(zip(media_types, ["MP3", "MP3", None, "AAC"])),
        "tracks": [
            (
                i,
                random_text(),
                random_fk(albums),
                random_fk(media_types),
                random_fk(genres),
                random_text(),
            )
            + (
                maybe_null(rng.choice([-1, 0, 1000, 200_000])),
                maybe_null(2**33),
                random_price(),
            )
            for i in tracks
        ],
        "employees": [
            (i, random_text(), random_text(), random_text(), random_fk(employees))
            for i in employees
        ],
        "customers": [
            (
                i,
                random_text(),
                random_text(),
                random_text(),
                rng.choice(countries),
                None,
                random_fk(employees),
            )
            for i in customers
        ],
        "invoices": [
            (i, random_fk(customers), random_timestamp(), random_price())
            for i in invoices
        ],
        "invoice_lines": [(i, *random_line_values()) for i in lines],
        "invoice_line_changes": changes,
        "invoice_uploads": list(enumerate(EDGE_CASE_UPLOADS)),
    }


def _typed(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(value)
    return value
