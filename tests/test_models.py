"""Tests for model performance on held-out data and for leakage of future data."""

from datetime import datetime
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitally import Records
from civitally.models.approvals import permit_days_estimate
from civitally.models.forecast import inspection_volume_forecast
from civitally.models.resets import hearing_reset_risk
from civitally.models.routing import complaint_routing
from civitally.models.themes import complaint_topics
from civitally.models.zones import inspection_zones
from civitally.statements import load_statement
from tests.compare import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.tables import collect_by_key, make_input_df

OPEN_CASE = {"division_id": 3, "is_closed": False, "is_deleted": False}


def cases(spark, rows: list[dict]) -> dict:
    case_rows = [
        OPEN_CASE | row | {"case_id": case_id} for case_id, row in enumerate(rows)
    ]
    return {
        "cases": make_input_df(spark, "cases", case_rows),
        "case_details": make_input_df(spark, "case_details", []),
    }


@pytest.mark.parametrize(
    ("job", "sound", "held_out"),
    [
        (hearing_reset_risk, "risk BETWEEN 0 AND 1", "held_out_hearings"),
        (permit_days_estimate, "predicted_days BETWEEN 0 AND 1e9", "held_out_permits"),
        (complaint_routing, "predicted_division IN (3, 4, -1)", "held_out_complaints"),
    ],
)
def test_every_held_out_row_gets_a_valid_prediction(spark, messy, job, sound, held_out):
    result = job(spark, messy)
    assert_matches_sql(
        result.where(sound).drop(result.columns[-1]), load_statement(held_out), messy
    )


def test_reset_risk_meets_auc_and_calibration_thresholds(spark, large):
    predictions = hearing_reset_risk(spark, large).toPandas()
    pos_scores = predictions.risk[predictions.was_reset].to_numpy()
    neg_scores = predictions.risk[~predictions.was_reset].to_numpy()
    area_under_curve = (1 + np.sign(pos_scores[:, None] - neg_scores).mean()) / 2
    assert area_under_curve >= 0.7
    assert abs(predictions.risk.mean() - predictions.was_reset.mean()) <= 0.04


def test_reset_risk_ignores_events_at_or_after_the_hearing(spark, typical):
    records = Records(spark, typical)
    risks_df = hearing_reset_risk(spark, records)
    resets_df = records.case_events.join(
        risks_df.where("was_reset"), "event_id", "left_semi"
    )
    leaked_events_df = resets_df.withColumns(
        {
            "event_id": -F.col("event_id"),
            "event_type_id": F.lit(5),
            "status": F.lit("Returned"),
        }
    )
    leaky_records = Records(
        spark, typical, case_events=records.case_events.unionByName(leaked_events_df)
    )
    assert_same_rows(hearing_reset_risk(spark, leaky_records), risks_df)


@pytest.mark.parametrize(("status", "risk"), [("Guilty", 0), ("Reset", 1)])
def test_reset_risk_handles_single_class_labels(spark, messy, status, risk):
    events_df = Records(spark, messy).case_events.withColumn("status", F.lit(status))
    predictions = hearing_reset_risk(
        spark, Records(spark, messy, case_events=events_df)
    ).toPandas()
    assert len(predictions) and np.allclose(predictions.risk, risk, atol=0.01)


def test_permit_estimate_beats_median_baseline(spark, large):
    [(median,)] = run_reference_sql("median_training_days", large)
    predictions = permit_days_estimate(spark, large).toPandas()

    def mean_abs_log_error(predicted) -> float:
        return np.abs(np.log1p(predicted) - np.log1p(predictions.actual_days)).mean()

    assert mean_abs_log_error(predictions.predicted_days) <= 0.75 * mean_abs_log_error(
        median
    )


def test_permit_estimate_handles_constant_target(spark, messy):
    records = Records(spark, messy)
    same_day_df = records.permit_details.join(records.permits, "permit_id").withColumn(
        "issued_at", F.col("filed_at")
    )
    source = Records(
        spark, messy, permit_details=same_day_df.select(*records.permit_details.columns)
    )
    predictions = permit_days_estimate(spark, source).toPandas()
    assert len(predictions) and np.allclose(predictions.predicted_days, 0)


def test_permit_estimate_handles_high_cardinality_permit_types(run):
    permits = [
        f"work {type_id},{year}-04-01,{year}-{'05-31' if type_id % 2 else '04-02'}"
        for type_id in range(800)
        for year in (2013, 2014, 2015)
    ]
    predictions = run(
        permit_days_estimate,
        permits=";".join(["permit_type,filed_at,issued_at", *permits]),
        permit_events=";".join(["permit_id", *map(str, range(1, len(permits) + 1))]),
    ).toPandas()
    assert len(predictions) == 800 and np.allclose(
        predictions.predicted_days, predictions.actual_days, rtol=0.1
    )


def test_routing_handles_large_vocabulary_and_many_divisions(spark):
    words = ["".join(letters) for letters in product(ascii_lowercase, repeat=4)][
        :60_000
    ]
    train_date = datetime(2014, 1, 1)
    test_date = datetime(2015, 1, 1)
    train_examples = [(f", {' '.join(words)}", 3)] * 2
    train_examples += [
        (f"rare{word}", 10 + index) for index, word in enumerate(words[:1_200])
    ]
    source = cases(
        spark,
        [{"description": train_examples[-1][0], "filed_at": test_date}]
        + [
            {"description": text, "division_id": label, "filed_at": train_date}
            for text, label in train_examples
        ],
    )
    assert collect_by_key(
        complaint_routing(spark, source), "case_id", "predicted_division"
    ) == {0: 1_209}


def test_routing_meets_accuracy_threshold(spark, large):
    predictions = complaint_routing(spark, large).toPandas().dropna()
    assert (predictions.division_id == predictions.predicted_division).mean() >= 0.85


def test_routing_is_case_insensitive_and_does_not_truncate_text(spark):
    train_date = datetime(2014, 1, 1)
    test_date = datetime(2015, 1, 1)
    train_examples = [("weeds", 3)] * 6 + [("cornice", 40)] * 4
    test_texts = ["CORNICE", "", "unheard of", "filler, " * 5_000 + "cornice"]
    source = cases(
        spark,
        [{"description": text, "filed_at": test_date} for text in test_texts]
        + [
            {"description": text, "division_id": label, "filed_at": train_date}
            for text, label in train_examples
        ],
    )
    predictions = collect_by_key(
        complaint_routing(spark, source), "case_id", "predicted_division"
    )
    assert predictions == {0: 40, 1: 3, 2: 3, 3: 40}


def test_forecast_is_accurate_and_ignores_forecast_year_data(spark, large):
    forecast_df = inspection_volume_forecast(spark, large)
    predictions = forecast_df.toPandas()
    assert len(predictions) == 5 * 12
    assert (
        predictions.forecast - predictions.actual
    ).abs().sum() <= 0.12 * predictions.actual.sum()

    train_df = Records(spark, large).inspections.where("year(inspected_at) < 2015")
    train_only_forecast_df = inspection_volume_forecast(
        spark, Records(spark, large, inspections=train_df)
    )
    assert_same_rows(
        train_only_forecast_df,
        forecast_df.withColumn("actual", F.lit(0).cast("bigint")),
    )


def test_zones_are_compact_and_converged(spark, typical):
    zones = inspection_zones(spark, typical).toPandas()
    points = zones[["x", "y"]].to_numpy()
    assigned_centroids = zones[["centre_x", "centre_y"]].to_numpy()
    centroids = zones[["zone", "centre_x", "centre_y"]].drop_duplicates().to_numpy()
    assert sorted(centroids[:, 0]) == list(range(1, 13))

    squared_distances = ((points - assigned_centroids) ** 2).sum(axis=1)
    assert np.allclose(
        squared_distances,
        ((points[:, None] - centroids[:, 1:]) ** 2).sum(axis=2).min(axis=1),
    )
    assert squared_distances.sum() <= 0.12 * ((points - points.mean(axis=0)) ** 2).sum()
    zone_means = zones.groupby("zone")[["x", "y"]].transform("mean").to_numpy()
    assert ((points - zone_means) ** 2).sum() >= 0.98 * squared_distances.sum()


@pytest.mark.parametrize("points", [1, 5, 12, 13])
def test_every_zone_is_used_if_there_are_enough_points(spark, points):
    locations = [
        {"x": 500_000 + 0.25 * step**5, "y": 200_000.0} for step in range(points)
    ]
    zones = inspection_zones(
        spark, cases(spark, locations + locations[:1] * 300)
    ).toPandas()
    assert sorted(set(zones.zone)) == list(range(1, min(points, 12) + 1))


def test_themes_separate_complaint_subjects_from_boilerplate(spark):
    division_by_subject = {
        "roof partly fallen in": 3,
        "Dumped  TIRES": 3,
        "stucco over clapboard": 4,
    }
    locations = ["at the front", "behind the house", "by the canal"]
    rows = [
        {
            "description": f"Web form: {subject} {location}. Asks for a call back.",
            "division_id": division,
            "filed_at": datetime(2015, 1 if division == 3 else 4, 1),
        }
        for subject, division in division_by_subject.items()
        for location in locations * 10
    ]
    topics_df = complaint_topics(spark, cases(spark, [*rows, {"description": ""}, {}]))
    topics_df = topics_df.where("kind != 'stock wording'")
    assert collect_by_key(topics_df, "theme", "yearqtr", "cases", "share") == {
        "roof partly fallen in": ("2015 Q1", 30, 0.5),
        "dumped tires": ("2015 Q1", 30, 0.5),
        "stucco over clapboard": ("2015 Q2", 30, 1.0),
    }


def test_single_division_themes_are_its_most_frequent_phrases(spark):
    rows = [
        {"description": text} for text in ["dumped tires"] * 9 + ["sagging porch"] * 6
    ]
    topics_df = complaint_topics(spark, cases(spark, rows))
    assert collect_by_key(topics_df, "theme", "share") == {
        "dumped tires": 0.6,
        "sagging porch": 0.4,
    }


def test_short_long_and_cross_division_themes_are_each_extracted_once(spark):
    long_text = "water runs from under the wall onto the footpath every time it rains"
    divisions_by_text = {"Graffiti": [3], long_text: [4], "flood damage": [3, 4]}
    rows = [
        {"description": text, "division_id": division}
        for text, divisions in divisions_by_text.items()
        for division in divisions * 20
    ]
    assert collect_by_key(
        complaint_topics(spark, cases(spark, rows)), "theme", "kind", "cases"
    ) == {
        "graffiti": ("specific", 20),
        long_text: ("specific", 20),
        "flood damage": ("general", 40),
    }


def test_all_themes_are_found_in_large_dataset(spark, large):
    frequent_df = complaint_topics(spark, large).where(
        "kind = 'specific' AND theme_cases >= 200"
    )
    themes = {row.theme for row in frequent_df.select("theme").distinct().collect()}
    assert (
        len(themes) == 60
        and {"hydrant hidden", "alley gated", "drain grate missing"} <= themes
    )
