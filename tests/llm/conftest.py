import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    """Use few partitions: the test tables are tiny, so extra tasks only add overhead."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )
