"""Reader for the monthly ledgers that staff maintain in spreadsheets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators.joins import union_all


def read_ledgers(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read CSV files of ISO dates and amounts, keyed by ledger name, as ``monthly_ledgers``.

    Columns are mapped by position because headers differ between files. ``NA`` is read as null.
    Malformed values fail the read, so that a typo is not mistaken for a missing amount.
    """
    return union_all(
        spark.read.csv(
            str(path),
            "ledger_month DATE, amount INT",
            header=True,
            nullValue="NA",
            dateFormat="yyyy-MM-dd",
            mode="FAILFAST",
        ).select(F.lit(name).alias("ledger"), "*")
        for name, path in paths.items()
    )
