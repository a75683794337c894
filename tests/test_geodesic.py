import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import column, get_physical_plan
from txnrisk.functions.geodesic import (
    EQUATOR_RADIUS_KM,
    POLE_RADIUS_KM,
    with_distance_km,
)
from txnrisk.sources.formats import create_small_table

MILLIMETRE_KM = 1e-6
QUARTER_MERIDIAN_KM = 10_001.965729


def compute_distances(spark, point_pairs):
    records = [(i, *pair) for i, pair in enumerate(point_pairs)]
    df = create_small_table(
        spark, records, "id int, lat1 double, lon1 double, lat2 double, lon2 double"
    )
    return with_distance_km(df, "km", (df.lat1, df.lon1), (df.lat2, df.lon2))


def walk(latitude, azimuth, length_km, steps=2_000):
    """Return the endpoint of an ellipsoidal geodesic from longitude 0, using RK4 integration."""
    scale = (
        np.array([[EQUATOR_RADIUS_KM], [EQUATOR_RADIUS_KM], [POLE_RADIUS_KM]]) ** -2.0
    )
    lat = np.radians(latitude)
    az = np.radians(azimuth)
    up = np.array([np.cos(lat), 0 * lat, np.sin(lat)])
    heading = np.array(
        [-np.sin(lat) * np.cos(az), np.sin(az), np.cos(lat) * np.cos(az)]
    )
    state = np.array([up / scale / np.sqrt((up**2 / scale).sum(axis=0)), heading])

    def compute_increment(state):
        normal, velocity = state[0] * scale, state[1]
        curvature_factor = (velocity**2 * scale).sum(axis=0) / (normal**2).sum(axis=0)
        return np.array([velocity, -curvature_factor * normal]) * length_km / steps

    for _ in range(steps):
        k1 = compute_increment(state)
        k2 = compute_increment(state + k1 / 2)
        k3 = compute_increment(state + k2 / 2)
        state = state + (k1 + 2 * k2 + 2 * k3 + compute_increment(state + k3)) / 6
    x, y, z = state[0] * scale
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


def test_known_distances(spark):
    expected = {
        (0, 0, 0, 1): EQUATOR_RADIUS_KM * math.pi / 180,
        (0, 179.5, 0, -179.5): EQUATOR_RADIUS_KM * math.pi / 180,
        (0, 0, 0, 179): EQUATOR_RADIUS_KM * math.pi * 179 / 180,
        (0, 0, 1, 0): 110.574389,
        (0, 0, 90, 0): QUARTER_MERIDIAN_KM,
        (0, 0, 0, 180): 2 * QUARTER_MERIDIAN_KM,
        (90, 0, -90, 0): 2 * QUARTER_MERIDIAN_KM,
        (10, -20, -10, 160): 2 * QUARTER_MERIDIAN_KM,
        # The nearly antipodal example in Karney (2013).
        (-30, 0, 29.9, 179.8): 19_989.832828,
    }
    distances = column(compute_distances(spark, expected), "km", "id")
    assert distances == pytest.approx(list(expected.values()), abs=MILLIMETRE_KM)


def test_distance_matches_integrated_geodesic_length(spark):
    rng = np.random.default_rng(1)
    # Up to half the circumference of the inscribed sphere, every geodesic is a shortest path.
    max_km = math.pi * POLE_RADIUS_KM
    short = 10 ** rng.uniform(-3, 3, 300)
    near_antipodal = max_km - 3 ** rng.uniform(0, 7, 600)
    lengths = np.concatenate([short, rng.uniform(0, max_km, 900), near_antipodal])
    start_lats = rng.uniform(-90, 90, len(lengths)) * rng.choice(
        [1, 1, 1, 1e-3, 0], len(lengths)
    )
    azimuths = 90 + rng.uniform(-180, 180, len(lengths)) * rng.choice(
        [1, 1, 1e-3], len(lengths)
    )
    point_pairs = zip(start_lats, 0 * start_lats, *walk(start_lats, azimuths, lengths))
    assert column(compute_distances(spark, point_pairs), "km", "id") == pytest.approx(
        lengths, abs=MILLIMETRE_KM
    )


def test_distance_is_zero_for_identical_points_and_null_for_invalid_coordinates(spark):
    identical = [
        (0, 0, 0, 0),
        (48.5, -77.3, 48.5, -77.3),
        (-90, 5, -90, 5),
        (3, 180, 3, -180),
    ]
    invalid = [(None, 0, 1, 1), (0, 0, 1, math.nan), (90.1, 0, 1, 1), (0, 0, 1, -181)]
    assert (
        column(compute_distances(spark, identical + invalid), "km", "id")
        == [0.0] * 4 + [None] * 4
    )


def test_distance_filter_keeps_plan_small_and_avoids_python_udfs(odd_transactions):
    point = col("latitude"), col("longitude")
    filtered_df = with_distance_km(odd_transactions, "km", point, point[::-1]).filter(
        "km > 100"
    )
    plan = get_physical_plan(filtered_df)
    assert len(plan) < 50_000 and "Python" not in plan
