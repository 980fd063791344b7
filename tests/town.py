"""Helpers for building test tables from minimal inline CSV and checking expected rows."""

import re
import textwrap
from pathlib import Path

from pyspark.sql import DataFrame

from tests.tables import make_arrow_table, write_tables

_COLUMN_DEFAULTS = {
    "case_id": 1,
    "division_id": 3,
    "description": "weeds",
    "event_type_id": 3,
    "status": "Guilty",
    "division": "HDLC",
    "event_name": "Permit Issued",
    "change_op": "update",
    "is_closed": False,
    "is_complete": True,
    "is_deleted": False,
}
_AUTO_ID_COLUMNS = {
    "cases": "case_id",
    "case_details": "case_id",
    "inspections": "inspection_id",
    "case_events": "event_id",
    "case_event_changes": "change_id",
    "case_closures": "closure_id",
    "permits": "permit_id",
    "permit_details": "permit_id",
}


def write_test_tables(output_dir: Path, **tables: str) -> str:
    """Write tables from CSV strings, where ``;`` is a line break and a lone ``-`` line is null.

    Omitted columns use defaults: rows are not deleted, IDs increment from 1, and events are
    hearings for case 1. The ``cases`` and ``permits`` CSVs also populate their detail tables by
    default. Event types 1 to 4 are inspection, notice, hearing and penalty.
    """
    tables.setdefault("event_types", "event_type_id,category;1,1;2,2;3,3;4,4")
    tables.setdefault("cases", "case_id;1")
    tables.setdefault("case_details", tables["cases"])
    if "permits" in tables:
        tables.setdefault("permit_details", tables["permits"])
    output_dir.mkdir(exist_ok=True)
    return write_tables(
        output_dir,
        {
            table: _parse_rows_with_defaults(table, text)
            for table, text in tables.items()
        },
    )


def _parse_rows_with_defaults(table: str, text: str) -> list[dict]:
    text = _normalize_lines(text)
    columns = text.partition("\n")[0].split(",")
    rows = make_arrow_table(table, re.sub("(?m)^-$", '""', text) + "\n").to_pylist()
    return [
        _COLUMN_DEFAULTS
        | {_AUTO_ID_COLUMNS.get(table): row_id}
        | {name: row.get(name) for name in columns}
        for row_id, row in enumerate(rows, 1)
    ]


def assert_rows(df: DataFrame, expected: str) -> None:
    """Assert that ``df`` matches the ``expected`` lines in any order, rounding floats to 3 decimals."""

    def format_value(value: object) -> str:
        if isinstance(value, float):
            return f"{round(value, 3) + 0:g}"
        return "" if value is None else str(value)

    actual_lines = sorted(",".join(map(format_value, row)) for row in df.collect())
    expected_lines = sorted(_normalize_lines(expected).split("\n"))
    assert actual_lines == expected_lines, f"{actual_lines} is not {expected_lines}"


def _normalize_lines(text: str) -> str:
    return textwrap.dedent(text).strip("\n").replace(";", "\n")
