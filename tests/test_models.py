"""Tests that evaluate the ML jobs on held-out rows or injected faults."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from sitesync.definitions import build_job_sql
from sitesync.jobs import discover_jobs
from sitesync.models.error_codes import classify_error_codes
from sitesync.models.feed_volume import forecast_feed_volume
from sitesync.models.plausibility import detect_implausible_results
from sitesync.models.producer_clusters import (
    FEATURE_COLUMNS,
    cluster_producer_behaviour,
)
from sitesync.models.ranges import trimmed_result_ranges
from sitesync.models.templates import mine_fault_templates
from sitesync.models.turnaround import predict_result_turnaround
from sitesync.sources.store import TableStore
from tests.tables import collect_tuples

CUTOFF = datetime(2025, 3, 6)
JOBS_WITHOUT_DEFINITION = [
    job for job in discover_jobs().values() if not build_job_sql(job)
]


def test_turnaround_model_beats_median_per_test_code_baseline(spark, medium_dir):
    columns = [
        "source_site",
        "result_id",
        "test_code",
        "created_date",
        "result_received_date",
    ]
    train = pd.read_parquet(f"{medium_dir}/site_results.parquet", columns=columns)
    train = train.dropna().drop_duplicates()
    train["minutes"] = (train.result_received_date - train.created_date) / timedelta(
        minutes=1
    )
    train = train[(train.minutes > 0) & (train.result_received_date < CUTOFF)]

    predictions = predict_result_turnaround(spark, medium_dir).toPandas()
    medians = predictions.test_code.map(train.groupby("test_code").minutes.median())
    baseline = medians.fillna(train.minutes.median())

    def mean_absolute_log_error(predicted):
        return np.abs(np.log(predicted / predictions.actual_minutes)).mean(skipna=False)

    assert mean_absolute_log_error(
        predictions.predicted_minutes
    ) < 0.95 * mean_absolute_log_error(baseline)


def test_predicted_error_codes_match_held_out_labels(spark, medium_dir):
    predictions = classify_error_codes(spark, medium_dir).toPandas()
    held_out = predictions.dropna(subset=["error_code"])
    assert (held_out.id % 5 == 0).all() and predictions.predicted_code.notna().all()
    assert (held_out.predicted_code == held_out.error_code).mean() >= 0.85


def test_forecast_beats_hourly_mean_baseline(spark, medium_dir):
    feed = pd.read_parquet(
        f"{medium_dir}/change_feed.parquet", columns=["topic", "arrived_at"]
    )
    train = feed[feed.arrived_at < datetime(2025, 3, 10)]
    hourly_means = train.groupby(["topic", train.arrived_at.dt.hour]).size() / 7
    rows = forecast_feed_volume(spark, medium_dir).collect()
    assert len(rows) == 12 * train.topic.nunique()
    assert sum(abs(row.predicted_messages - row.actual_messages) for row in rows) < sum(
        abs(hourly_means.get((row.topic, row.hour_start.hour), 0) - row.actual_messages)
        for row in rows
    )


def test_producer_clusters_are_compact_and_match_saved_centroids(
    spark, medium_dir, tmp_path
):
    assignments = cluster_producer_behaviour(
        spark, medium_dir, output_dir=str(tmp_path)
    ).toPandas()
    log_features = np.log1p(assignments[list(FEATURE_COLUMNS)])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(assignments.cluster_no).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == assignments.cluster_no
    ).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.4 * (scaled_features**2).to_numpy().sum()
    )

    saved_centroids = collect_tuples(
        TableStore(spark, str(tmp_path)).read("cluster_means")
    )
    assert np.allclose([centroid for _, centroid in saved_centroids], centroids)
