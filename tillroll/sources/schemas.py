"""Schemas for the store's tables.

The first column of each store table is a unique, non-null primary key. All other columns are
nullable, and any foreign key may reference a missing row.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_PRICE = DecimalType(12, 2)
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


STORE_TABLES = {
    "artists": _build_schema(artist_id=_ID, artist_name=_TEXT),
    "albums": _build_schema(album_id=_ID, album_title=_TEXT, artist_id=_ID),
    "tracks": _build_schema(
        track_id=_ID,
        track_name=_TEXT,
        album_id=_ID,
        media_type_id=_ID,
        genre_id=_ID,
        composer=_TEXT,
        duration_ms=LongType(),
        size_bytes=LongType(),
        unit_price=_PRICE,
    ),
    "genres": _build_schema(genre_id=_ID, genre_name=_TEXT),
    "media_types": _build_schema(media_type_id=_ID, media_type_name=_TEXT),
    "customers": _build_schema(
        customer_id=_ID,
        first_name=_TEXT,
        last_name=_TEXT,
        city=_TEXT,
        country=_TEXT,
        email=_TEXT,
        support_rep_id=_ID,
    ),
    "employees": _build_schema(
        employee_id=_ID,
        first_name=_TEXT,
        last_name=_TEXT,
        job_title=_TEXT,
        reports_to=_ID,
    ),
    "invoices": _build_schema(
        invoice_id=_ID, customer_id=_ID, invoice_date=_TIME, total=_PRICE
    ),
    "invoice_lines": _build_schema(
        invoice_line_id=_ID,
        invoice_id=_ID,
        track_id=_ID,
        unit_price=_PRICE,
        quantity=IntegerType(),
    ),
}

# Each entry is (table, foreign key column, referenced table).
FOREIGN_KEYS = (
    ("albums", "artist_id", "artists"),
    ("tracks", "album_id", "albums"),
    ("tracks", "media_type_id", "media_types"),
    ("tracks", "genre_id", "genres"),
    ("customers", "support_rep_id", "employees"),
    ("employees", "reports_to", "employees"),
    ("invoices", "customer_id", "customers"),
    ("invoice_lines", "invoice_id", "invoices"),
    ("invoice_lines", "track_id", "tracks"),
)

FEEDS = {
    "invoice_line_changes": _build_schema(
        change_id=_ID,
        invoice_line_id=_ID,
        change_type=_TEXT,
        changed_at=_TIME,
        invoice_id=_ID,
        track_id=_ID,
        unit_price=_PRICE,
        quantity=IntegerType(),
    ),
    "invoice_uploads": _build_schema(upload_id=_ID, csv_line=_TEXT),
}

SCHEMAS = STORE_TABLES | FEEDS
