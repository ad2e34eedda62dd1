"""Validate fitted models against held-out values and brute-force search. Modified and generated inputs are synthetic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, count_if, explode, hour, lit, when

from tests.builders import frame, values
from tests.comparison import assert_same_rows, run_sql
from wattloom.defaults import TRAINING_END
from wattloom.functions.times import at
from wattloom.learning import queries
from wattloom.learning.faults import score_reviewed_hours
from wattloom.learning.forecast import forecast_hours
from wattloom.learning.imputation import impute_energy
from wattloom.learning.kinds import predict_kinds
from wattloom.models.queries import load_events, load_hourly_energy
from wattloom.operators.clustering import k_means
from wattloom.operators.neighbours import nearest_neighbours
from wattloom.sources.dataset import read_table
from wattloom.sqlfiles import render_sql

TIMED_EVENTS_SQL = f"(FROM ({render_sql('stage_events')}) WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL)"
LABELS_SQL = """SELECT DISTINCT ON (device_id, event_hour) device_id, event_hour, is_fault
            FROM fault_reviews WHERE is_fault IS NOT NULL ORDER BY reviewed_at DESC, review_id DESC"""


def reference_load_shapes(data_dir: str) -> dict[str, list[float]]:
    return {
        row["device_id"]: row["shape"]
        for row in run_sql(render_sql("load_shapes"), data_dir).to_pylist()
    }


def roc_auc(scores: pd.Series, is_fault: pd.Series) -> float:
    num_positives = is_fault.sum()
    num_negatives = (~is_fault).sum()
    assert min(num_positives, num_negatives) >= 100
    return (scores.rank()[is_fault].mean() - (num_positives + 1) / 2) / num_negatives


def assert_near_neighbours(
    actual: pd.DataFrame, points: dict[str, list[float]]
) -> None:
    k = min(5, len(points) - 1)
    index_by_name = {name: index for index, name in enumerate(points)}
    vectors = np.array(list(points.values()))
    actual = actual.set_axis(["id", "rank", "peer", "distance"], axis=1).sort_values(
        ["id", "rank"]
    )
    assert list(zip(actual.id, actual["rank"])) == [
        (name, n + 1) for name in sorted(points) for n in range(k)
    ]
    assert (actual.id != actual.peer).all() and not actual.duplicated(
        ["id", "peer"]
    ).any()
    assert actual.groupby("id").distance.is_monotonic_increasing.all()
    offsets = (
        vectors[actual.id.map(index_by_name)] - vectors[actual.peer.map(index_by_name)]
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
    )
    exact_distances = [
        np.sort(np.linalg.norm(vectors - points[name], axis=1))[1 : k + 1]
        for name in sorted(points)
    ]
    assert (
        actual.distance <= 1.1 * np.concatenate(exact_distances) + 1e-6
    ).mean() >= 0.95


def test_similar_devices_approximate_exact_neighbours(spark, any_dir):
    assert_near_neighbours(
        queries.approx_similar_devices(spark, any_dir).toPandas(),
        reference_load_shapes(any_dir),
    )


def test_nearest_neighbours_searches_across_cells_with_duplicate_points(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 6)) @ rng.normal(size=(6, 24))
    vectors[::3] = vectors[0]
    points = {f"p{index}": vector.tolist() for index, vector in enumerate(vectors)}
    df = frame(spark, points.items(), "id string, vector array<double>")
    assert_near_neighbours(
        nearest_neighbours(df, "id", "vector", 5, cell_size=64).toPandas(), points
    )


def test_load_shape_clusters_converge_and_beat_noon_load_baseline(spark, any_dir):
    shapes = pd.DataFrame(reference_load_shapes(any_dir)).T.sort_index()
    actual = (
        queries.load_shape_clusters(spark, any_dir)
        .toPandas()
        .set_index("device_id")
        .sort_index()
    )
    assert list(actual.index) == list(shapes.index) and set(actual.cluster_id) <= set(
        range(5)
    )
    centroids = shapes.groupby(actual.cluster_id).mean()
    distances = pd.DataFrame(
        {
            cluster: np.linalg.norm(shapes - mean, axis=1)
            for cluster, mean in centroids.iterrows()
        }
    )
    assert list(distances.idxmin(axis=1)) == list(actual.cluster_id)
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-9)
    by_noon_load = np.array_split(shapes.sort_values(12, kind="stable").to_numpy(), 5)
    assert (actual.distance**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in by_noon_load
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 2)) + 6 * rng.integers(3, size=(300, 2))
    df = frame(spark, enumerate(vectors.tolist()), "id long, vector array<double>")
    assert_same_rows(
        k_means(df.repartition(7), "id", "vector", 4),
        k_means(df.coalesce(1), "id", "vector", 4),
    )


def test_identical_points_form_one_cluster(spark):
    df = frame(
        spark,
        [(point_id, [1.0, 2.0]) for point_id in range(3)],
        "id long, vector array<double>",
    )
    assert {
        (row.cluster_id, row.distance)
        for row in k_means(df, "id", "vector", 5).collect()
    } == {(0, 0.0)}


def test_forecast_beats_training_mean_baseline(spark, fleet_dir):
    sql = f"""SELECT building_id, device_id, avg(avg_energy_kwh) AS mean_kwh FROM ({render_sql("known_device_hours")})
              WHERE event_hour < '{TRAINING_END}' GROUP BY ALL HAVING count(*) >= 168"""
    means = run_sql(sql, fleet_dir).to_pandas()
    result = (
        queries.hourly_energy_forecast(spark, fleet_dir)
        .toPandas()
        .merge(means, how="left")
    )
    assert len(result) == 168 * len(means) and result.forecast_kwh.between(0, 1e9).all()
    mae, baseline_mae = (
        (result[column] - result.actual_kwh).abs().mean()
        for column in ("forecast_kwh", "mean_kwh")
    )
    assert mae <= 0.75 * baseline_mae


def test_forecast_ignores_data_after_training_end(spark, awkward_dir):
    hourly_df = load_hourly_energy(spark, awkward_dir)
    expected_df = forecast_hours(
        hourly_df.where(col("event_hour") < at(TRAINING_END)), TRAINING_END
    )
    assert_same_rows(
        forecast_hours(hourly_df, TRAINING_END), expected_df, ignore=["actual_kwh"]
    )


def test_imputation_beats_device_mean_baseline(spark, any_dir):
    sql = f"""
        SELECT event_id, device_id, event_timestamp, energy_consumption_kwh AS actual_kwh,
               avg(known) OVER (PARTITION BY device_id) AS mean_kwh
        FROM (SELECT *, if(hour(event_timestamp) <> 10, energy_consumption_kwh, NULL) AS known FROM {TIMED_EVENTS_SQL})
        QUALIFY known IS NULL AND count(known) OVER (PARTITION BY device_id) >= 96"""
    estimates_df = queries.missing_energy_estimates(spark, any_dir)
    expected = run_sql(sql, any_dir)
    assert_same_rows(estimates_df, expected, ignore=["estimated_kwh", "mean_kwh"])
    result = estimates_df.toPandas()
    expected = expected.to_pandas()
    assert result.estimated_kwh.between(0, 1e9).all()
    metrics = estimates_df.schema["estimated_kwh"].metadata
    assert metrics["model_error"] == pytest.approx(
        (result.estimated_kwh - result.actual_kwh).abs().mean()
    )
    assert metrics["baseline_error"] == pytest.approx(
        (expected.mean_kwh - expected.actual_kwh).abs().mean()
    )
    assert metrics["model_error"] <= 0.7 * metrics["baseline_error"]


def test_imputation_ignores_held_out_energy(spark, awkward_dir):
    events_df = load_events(spark, awkward_dir)
    held_out = hour("event_timestamp") == 10
    modified_df = events_df.withColumn(
        "energy_consumption_kwh", col("energy_consumption_kwh") + held_out.cast("int")
    )
    assert_same_rows(
        impute_energy(modified_df, held_out),
        impute_energy(events_df, held_out),
        ignore=["actual_kwh"],
    )


def test_fault_classifier_meets_auc_threshold_on_held_out_hours(spark, fleet_dir):
    predictions = queries.fault_classifier(spark, fleet_dir).toPandas()
    assert roc_auc(predictions.fault_probability, predictions.is_fault) >= 0.8


def test_fault_classifier_scores_all_held_out_labels_without_leakage(
    spark, awkward_dir
):
    scored_df = queries.fault_classifier(spark, awkward_dir)
    held_out_labels = run_sql(
        f"FROM ({LABELS_SQL}) WHERE event_hour >= '{TRAINING_END}'", awkward_dir
    )
    assert_same_rows(scored_df, held_out_labels, ignore=["fault_probability"])
    assert scored_df.toPandas().fault_probability.between(0, 1).all()

    reviews_df = read_table(spark, awkward_dir, "fault_reviews").repartition(3)
    flipped_df = reviews_df.withColumn(
        "is_fault", col("is_fault") != (col("event_hour") >= at(TRAINING_END))
    )
    rescored_df = score_reviewed_hours(
        load_events(spark, awkward_dir), flipped_df, TRAINING_END
    )
    assert_same_rows(rescored_df, scored_df, ignore=["is_fault"])


def test_kind_classifier_meets_accuracy_threshold(spark, fleet_dir):
    predictions = queries.device_kind_classifier(spark, fleet_dir).toPandas()
    sql = f"SELECT device_id FROM {TIMED_EVENTS_SQL} GROUP BY ALL HAVING count(energy_consumption_kwh) >= 192"
    assert sorted(predictions.device_id) == sorted(
        run_sql(sql, fleet_dir)["device_id"].to_pylist()
    )
    labelled = predictions.dropna(subset="registered_kind")
    assert len(labelled) >= 30 and set(predictions.predicted_kind) <= set(
        labelled.registered_kind
    )
    assert (labelled.predicted_kind == labelled.registered_kind).mean() >= 0.7


def test_kind_prediction_excludes_own_label(spark, awkward_dir):
    registry_df = read_table(spark, awkward_dir, "device_registry").withColumn(
        "device_kind", col("device_id")
    )
    predictions = predict_kinds(load_events(spark, awkward_dir), registry_df).toPandas()
    assert (
        predictions.predicted_kind.notna().all()
        and (predictions.predicted_kind != predictions.device_id).all()
    )


def test_multivariate_scores_cover_every_device_hour(spark, awkward_dir):
    scores_df = queries.multivariate_anomaly_scores(spark, awkward_dir)
    sql = f"SELECT DISTINCT device_id, time_bucket(INTERVAL 1 HOUR, event_timestamp) AS event_hour FROM {TIMED_EVENTS_SQL}"
    assert_same_rows(
        scores_df.select("device_id", "event_hour"), run_sql(sql, awkward_dir)
    )
    assert np.isfinite(scores_df.toPandas().anomaly_score).all()


def test_multivariate_scores_detect_reviewed_faults_without_labels(spark, fleet_dir):
    scores = queries.multivariate_anomaly_scores(spark, fleet_dir).toArrow().to_pandas()
    reviewed = scores.merge(run_sql(LABELS_SQL, fleet_dir).to_pandas())
    assert roc_auc(reviewed.anomaly_score, reviewed.is_fault) >= 0.8
    assert 0 < scores.is_anomaly.mean() < 0.1


def test_similar_devices_approximate_exact_neighbours_with_small_cells(
    spark, fleet_dir
):
    actual = queries.approx_similar_devices(spark, fleet_dir, cell_size=32).toPandas()
    assert_near_neighbours(actual, reference_load_shapes(fleet_dir))


def test_k_means_assigns_single_outlier_to_its_own_cluster(spark):
    y_coordinate = when(col("id") == 0, 1000.0).otherwise(
        col("id") % 2 + col("id") / 1e6
    )
    points_df = spark.range(20_000).withColumn(
        "vector", array(col("id") % 2.0, y_coordinate)
    )
    assert values(
        k_means(points_df, "id", "vector", 3).groupBy("cluster_id").count(), "count"
    ) == [1, 9999, 10_000]


def test_kind_classifier_handles_high_cardinality_labels(spark):
    n_kinds = 10_001
    devices = spark.range(2 * n_kinds).selectExpr(
        "string(id) AS device_id", f"string(id % {n_kinds}) AS device_kind"
    )
    events = devices.withColumn("hour", explode(lit([0, 6, 12, 18]))).selectExpr(
        "device_id",
        "make_timestamp_ntz(2026, 1, 1, hour, 0, 0) AS event_timestamp",
        "2 + xxhash64(device_kind, hour) / 1e19 + hash(device_id, hour) / 1e15 AS energy_consumption_kwh",
    )
    predictions = predict_kinds(events, devices, min_events=4, cell_size=10)
    assert (
        predictions.agg(
            count_if(col("predicted_kind") == col("registered_kind"))
        ).first()[0]
        == 2 * n_kinds
    )
