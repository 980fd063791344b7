"""Tests for radius joins against a brute-force pairwise reference."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitally.operators.proximity import radius_join
from civitally.plans import maps
from civitally.statements import load_statement
from tests.compare import assert_matches_sql
from tests.tables import collect_by_key, write_tables


def generate_skewed_points(seed: int) -> list[tuple[float, float]]:
    """Generate a sparse grid with many distance ties, a dense block, a line, a tiny cluster and two outliers."""
    rng = Random(seed)
    grid = [(rng.randint(1, 40) * 50.0, rng.randint(1, 40) * 50.0) for _ in range(200)]
    dense_block = [(rng.uniform(900, 1150), rng.uniform(900, 1150)) for _ in range(900)]
    line = [(300.0, 1510.0 + step) for step in range(150)]
    tiny_cluster = [
        (1700 + rng.random() * 1e-6, 400 + rng.random() * 1e-6) for _ in range(200)
    ]
    return list(
        dict.fromkeys(
            [*grid, *dense_block, *line, *tiny_cluster, (1e30, 1e30), (2e30, 1e30)]
        )
    )


@pytest.mark.parametrize("cell_points", [8, 10_000])
def test_counts_and_nearest_sites_match_brute_force(spark, cell_points):
    points = np.array(generate_skewed_points(0))
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    squared_distances_to_others = np.where(
        squared_distances > 0, squared_distances, np.inf
    )
    counts = (squared_distances <= 250**2).sum(axis=1)
    expected = {
        index: (
            count,
            nearest if squared_distances_to_others[index, nearest] <= 250**2 else None,
        )
        for index, (count, nearest) in enumerate(
            zip(counts, squared_distances_to_others.argmin(axis=1))
        )
    }

    rows = [(index, x, y, 1) for index, (x, y) in enumerate(points.tolist())]
    sites_df = spark.createDataFrame(rows, "site LONG, x DOUBLE, y DOUBLE, weight LONG")
    probes_df = sites_df.selectExpr("site AS probe", "x", "y")
    result = radius_join(
        probes_df,
        sites_df,
        250,
        summaries={"weight": F.sum},
        nearest="site",
        cell_points=cell_points,
    )
    result = result.groupBy("probe").agg(
        F.sum("weight").alias("count"),
        F.expr(
            "min(struct(squared_distance, site)) FILTER (WHERE squared_distance > 0) AS next"
        ),
    )
    assert collect_by_key(result, "probe", "count", "next.site") == expected


def test_dense_area_avoids_pairwise_row_explosion(spark):
    sites_df = spark.range(10_000).selectExpr(
        "double(1 + id % 100) AS x", "double(1 + id DIV 100) AS y", "1L AS weight"
    )
    result = radius_join(
        sites_df.drop("weight"), sites_df, 250, summaries={"weight": F.sum}
    )
    assert result.agg(F.count("*"), F.sum("weight")).first() == (10_000, 10_000**2)


@pytest.mark.parametrize(
    "job", [maps.nearby_open_cases, maps.fill_missing_districts, maps.blight_clusters]
)
def test_map_jobs_match_reference_sql_in_dense_cells(spark, tmp_path, job):
    points = generate_skewed_points(1)
    points = Random(1).sample(points + points[::9], len(points))
    defaults = {"division_id": 3, "is_closed": False, "is_deleted": False}
    cases = [
        defaults | {"case_id": index, "x": x, "y": y}
        for index, (x, y) in enumerate(points)
    ]
    districts = [
        {"case_id": index, "council_district": "ABC"[index % 3]}
        for index in range(len(points))
        if index % 7
    ]
    input_dir = write_tables(tmp_path, {"cases": cases, "case_details": districts})
    assert_matches_sql(job(spark, input_dir), load_statement(job.__name__), input_dir)
