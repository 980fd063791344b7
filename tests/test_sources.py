"""Tests for reading JDBC sources and open data exports."""

import uuid
from datetime import date, datetime

import pytest

from civitally import Database, Records
from civitally.sources.open_data import read_demolitions
from civitally.sources.schemas import SCHEMAS, SchemaError
from tests.tables import collect_by_key


@pytest.fixture
def jdbc_url(spark) -> str:
    """Return the JDBC URL of an empty in-memory Derby database in the test JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_jdbc_read_is_range_partitioned_and_uses_declared_schema(spark, jdbc_url):
    statement = spark._jvm.java.sql.DriverManager.getConnection(
        jdbc_url
    ).createStatement()
    statement.execute(
        "CREATE TABLE visits (inspection_id INT, case_id INT, inspected_at TIMESTAMP,"
        " is_complete SMALLINT, is_deleted SMALLINT, unused INT)"
    )
    statement.execute(
        "INSERT INTO visits VALUES (1, 7, '2015-06-08 02:30:00.5', 1, 0, 0),"
        " (50, NULL, NULL, 0, NULL, 0), (99, 7, '1900-01-01 00:00:00', 1, 1, 0),"
        " (NULL, 8, NULL, 0, 0, 0)"
    )
    database = Database(
        jdbc_url, relations={"inspections": "visits"}, connections=3, min_range=10
    )
    df = Records(spark, database).inspections

    assert df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in SCHEMAS["inspections"]
    ]
    assert df.rdd.getNumPartitions() == 3
    assert collect_by_key(df, *df.columns) == {
        1: (7, datetime(2015, 6, 8, 2, 30, 0, 500_000), True, False),
        50: (None, None, False, None),
        99: (7, datetime(1900, 1, 1), True, True),
        None: (8, None, False, False),
    }


@pytest.mark.parametrize(
    ("database", "fetched"),
    [
        (Database("jdbc:sqlserver://host"), "CONVERT(VARCHAR(32), inspected_at, 121)"),
        (Database("jdbc:postgresql://host"), "CAST(inspected_at AS VARCHAR(32))"),
        (
            Database("jdbc:sqlserver://host", time_as_text="iso({column})"),
            "iso(inspected_at)",
        ),
    ],
)
def test_timestamp_cast_matches_sql_dialect(database, fetched):
    assert f"{fetched} AS inspected_at" in database.query("inspections")


def test_database_repr_hides_credentials():
    # Dummy password, used only in this test.
    assert "sesame" not in repr(
        Database("jdbc:x;password=sesame", {"password": "sesame"})
    )


EXPORTS = {
    "csv": (
        "Units,Id,ADDRESS,Program,Demolition_Start\n"
        ' 2 ,1,1 Elm,"Storm, ""A""\nPhase",2015-01-15T00:00:00.000\n'
        'NA,2,2 Elm,"",\n'
        "two,3,3 Elm,,2015-01-16\n"
        "two,4,4 Elm,,2015-02-30\n"
    ),
    "json": (
        '{"Units": " 2 ", "Id": {"n": 1}, "ADDRESS": "1 Elm", "Program": "Storm, \\"A\\"\\nPhase",'
        ' "Demolition_Start": "2015-01-15T00:00:00.000"}\n'
        '{"units": "NA", "address": "2 Elm", "program": "", "demolition_start": null}\n\n'
        '{"units": "two", "address": "3 Elm", "demolition_start": "2015-01-16"}\n'
        '{"units": "two", "address": "4 Elm", "demolition_start": "2015-02-30"}\n'
    ),
}


@pytest.mark.parametrize("file_format", EXPORTS)
def test_reads_export_with_bom_and_crlf_line_endings(spark, tmp_path, file_format):
    text = EXPORTS[file_format].replace("\n", "\r\n")
    (tmp_path / "export").write_bytes(text.encode("utf-8-sig"))
    df = read_demolitions(spark, tmp_path / "export", file_format)
    actual = collect_by_key(df, "address", "units", "demolition_start")
    assert (actual["1 Elm"], actual["2 Elm"]) == (
        (" 2 ", "2015-01-15T00:00:00.000"),
        ("NA", None),
    )


@pytest.mark.parametrize(
    ("text", "fault"), [("", "no header"), ("address,units\n", "lacks")]
)
def test_csv_export_with_missing_columns_is_rejected(spark, tmp_path, text, fault):
    (tmp_path / "export").write_text(text)
    with pytest.raises(SchemaError, match=fault):
        read_demolitions(spark, tmp_path / "export", "csv")


@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("csv", "address,program,units,Units,demolition_start\na,b,1,2,c\n"),
        ("json", '{"units": "1", "Units": "2"}\n'),
    ],
)
def test_colliding_column_names_are_rejected(spark, tmp_path, file_format, text):
    (tmp_path / "export").write_text(text)
    with pytest.raises(Exception, match="collide in lower case"):
        read_demolitions(spark, tmp_path / "export", file_format).collect()
