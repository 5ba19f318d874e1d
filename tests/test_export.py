"""Tests for exports, topic runs and SQL views."""

import pathlib
from datetime import datetime

import pytest

from tests.stores import write_table
from tests.support import read_csv_records
from tillroll import Store
from tillroll.reports.index import REPORTS


def format_csv_value(value, precision="auto") -> str:
    if isinstance(value, datetime):
        return value.isoformat(" ", precision)
    return "" if value is None else str(value)


def read_reports(output_dir: pathlib.Path) -> dict[str, list]:
    report_dirs = [path for path in output_dir.glob("[1-5]_*/*") if path.is_dir()]
    return {
        path.relative_to(output_dir).as_posix(): read_csv_records(path)
        for path in report_dirs
    }


def test_reports_depend_only_on_declared_tables(spark, empty):
    full_store = Store(spark, empty)
    for report in REPORTS:
        declared_tables = {name: full_store.table(name) for name in report.tables}
        report.build(spark, Store(spark, frames=declared_tables))
