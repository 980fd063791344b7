"""Explicit schemas for all input tables. Types are never inferred from the data."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_EVENT_COLUMNS = {
    "event_id": _BIGINT,
    "case_id": _BIGINT,
    "event_type_id": _BIGINT,
    "event_name": _STRING,
    "event_at": _TIMESTAMP_NTZ,
    "status": _STRING,
    "spawn_id": _BIGINT,
    "spawn_type": _INT,
    "is_complete": _BOOLEAN,
    "is_deleted": _BOOLEAN,
}

OPERATIONAL_SCHEMAS = {
    "cases": _build_schema(
        case_id=_BIGINT,
        case_number=_STRING,
        location=_STRING,
        description=_STRING,
        filed_at=_TIMESTAMP_NTZ,
        created_at=_TIMESTAMP_NTZ,
        division_id=_INT,
        is_closed=_BOOLEAN,
        is_deleted=_BOOLEAN,
        x=_DOUBLE,
        y=_DOUBLE,
    ),
    "case_details": _build_schema(
        case_id=_BIGINT,
        initial_inspection_at=_TIMESTAMP_NTZ,
        initial_inspection_status=_STRING,
        first_inspection_at=_TIMESTAMP_NTZ,
        council_district=_STRING,
    ),
    "case_events": _build_schema(**_EVENT_COLUMNS),
    "event_types": _build_schema(event_type_id=_BIGINT, category=_INT),
    "inspections": _build_schema(
        inspection_id=_BIGINT,
        case_id=_BIGINT,
        inspected_at=_TIMESTAMP_NTZ,
        is_complete=_BOOLEAN,
        is_deleted=_BOOLEAN,
    ),
    "permits": _build_schema(
        permit_id=_BIGINT,
        num=_BIGINT,
        permit_number=_STRING,
        ref_code=_STRING,
        code=_STRING,
        submittal_type=_STRING,
        description=_STRING,
        filed_at=_TIMESTAMP_NTZ,
        expires_at=_TIMESTAMP_NTZ,
        is_closed=_BOOLEAN,
        is_deleted=_BOOLEAN,
    ),
    "permit_details": _build_schema(
        permit_id=_BIGINT,
        division=_STRING,
        filing_date=_TIMESTAMP_NTZ,
        issued_at=_TIMESTAMP_NTZ,
        permit_type=_STRING,
    ),
    "permit_events": _build_schema(
        permit_id=_BIGINT, event_name=_STRING, is_complete=_BOOLEAN, is_deleted=_BOOLEAN
    ),
    "permit_meetings": _build_schema(permit_id=_BIGINT, is_deleted=_BOOLEAN),
}

SCHEMAS = {
    **OPERATIONAL_SCHEMAS,
    "case_event_changes": _build_schema(
        change_id=_BIGINT,
        changed_at=_TIMESTAMP_NTZ,
        change_op=_STRING,
        **_EVENT_COLUMNS,
    ),
    "case_closures": _build_schema(
        closure_id=_BIGINT,
        case_id=_BIGINT,
        closed_at=_TIMESTAMP_NTZ,
        reason=_STRING,
        is_deleted=_BOOLEAN,
    ),
    "divisions": _build_schema(division_id=_BIGINT, code=_STRING, name=_STRING),
    "demolitions": _build_schema(
        address=_STRING, program=_STRING, units=_STRING, demolition_start=_STRING
    ),
    "monthly_ledgers": _build_schema(ledger=_STRING, ledger_month=_DATE, amount=_INT),
}

# The two values of the ledger column in monthly_ledgers.
DEMOLITION_INSPECTIONS = "demolition_inspections"
LIEN_WAIVERS = "lien_waivers"


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


def lowercase_names(names: Iterable[str]) -> list[str]:
    """Lowercase column names, raising ``SchemaError`` if that produces duplicates."""
    lowercased = [name.lower() for name in names]
    duplicates = sorted(
        name for name, count in Counter(lowercased).items() if count > 1
    )
    if duplicates:
        raise SchemaError(
            f"column names collide in lower case: {', '.join(duplicates)}"
        )
    return lowercased


def find_schema_errors(table: str, actual_schema: StructType) -> list[str]:
    """Return a message for each declared column of ``table`` that is missing or has the wrong type."""
    actual_types = dict(
        zip(
            lowercase_names(actual_schema.names),
            (field.dataType for field in actual_schema),
        )
    )
    errors = []
    for field in SCHEMAS[table]:
        if field.name not in actual_types:
            errors.append(f"{table}.{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{table}.{field.name} is {actual}, not {expected}")
    return errors


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` case-insensitively and cast them to their types."""
    names = lowercase_names(df.columns)
    missing = [name for name in SCHEMAS[table].names if name not in names]
    if missing:
        raise SchemaError(f"{table} lacks {', '.join(missing)}")
    return df.toDF(*names).select(
        *(F.col(field.name).cast(field.dataType) for field in SCHEMAS[table])
    )
