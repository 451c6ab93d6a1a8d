"""Model tests: holdout accuracy, data leakage and detection of synthetic patterns."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.models.aircraft_type import predict_aircraft_types
from skytally.models.anomalies import score_track_anomalies
from skytally.models.common import is_holdout
from skytally.models.corridors import find_route_corridors
from skytally.models.destination import predict_destinations
from skytally.models.phases import MOTION_COLUMNS, cluster_flight_phases
from skytally.models.time_to_landing import predict_time_to_landing
from skytally.sources.storage import materialize_and_measure
from skytally.sources.tables import read_table, read_tables
from tests.support import (
    make_airports,
    make_flight,
    create_df,
    collect_sorted_rows,
    query_view,
)


def accuracy_and_baseline(fitted):
    _, is_test, actual, predicted = (
        column for _, column in fitted.result.toPandas().items()
    )
    assert predicted.notna().all()
    eval_mask = is_test & actual.notna()
    scores = (actual == predicted)[eval_mask].mean(), (
        actual[eval_mask] == actual[~is_test].mode()[0]
    ).mean()
    assert collect_sorted_rows(fitted.report, "test_accuracy", "baseline_accuracy") == [
        pytest.approx(scores)
    ]
    return scores


def test_aircraft_type_accuracy_is_at_least_three_times_baseline(spark, large_dir):
    fitted = predict_aircraft_types(read_table(spark, large_dir, "flights"))
    assert collect_sorted_rows(
        fitted.result, "id", "is_test", "aircraft_code"
    ) == query_view(large_dir, "aircraft_type_labels")
    accuracy, baseline = accuracy_and_baseline(fitted)
    assert accuracy >= 3 * baseline


def test_aircraft_type_model_has_no_label_leakage(spark, sample_dir):
    flights = read_table(spark, sample_dir, "flights")
    original = predict_aircraft_types(flights).result
    is_test = F.col("id").isin(
        [id_ for (id_,) in collect_sorted_rows(original.where("is_test"), "id")]
    )
    relabelled = flights.withColumn(
        "aircraft_code", F.when(is_test, "LEAK").otherwise(F.col("aircraft_code"))
    )
    columns = "id", "predicted_code"
    assert collect_sorted_rows(
        predict_aircraft_types(relabelled).result, *columns
    ) == collect_sorted_rows(original, *columns)


def test_destination_model_beats_baseline_without_label_leakage(spark, sample_dir):
    flights, airports = read_tables(spark, sample_dir, "flights", "airports")
    fitted = predict_destinations(flights, airports)
    assert collect_sorted_rows(
        fitted.result, "id", "is_test", "destination"
    ) == query_view(sample_dir, "destination_labels")
    accuracy, baseline = accuracy_and_baseline(fitted)
    assert accuracy >= baseline + 0.15

    masked_columns = {
        name: F.when(~is_holdout("id"), F.col(name))
        for name in ("destination_airport_iata", "number", "callsign")
    }
    masked_fit = predict_destinations(flights.withColumns(masked_columns), airports)
    columns = ("id", "predicted_destination")
    assert collect_sorted_rows(masked_fit.result, *columns) == collect_sorted_rows(
        fitted.result, *columns
    )


def test_time_to_landing_beats_median_baseline_without_temporal_leakage(
    spark, sample_dir
):
    flights, airports = read_tables(spark, sample_dir, "flights", "airports")
    fitted = predict_time_to_landing(flights, airports)
    rows = collect_sorted_rows(fitted.result)
    assert [row[:4] for row in rows] == query_view(sample_dir, "seconds_to_landing")

    is_test, actual, predicted = (np.array(column) for column in list(zip(*rows))[2:])
    errors = [
        np.abs(estimate - actual)[is_test].mean()
        for estimate in (predicted, np.median(actual[~is_test]))
    ]
    assert predicted.min() >= 0 and errors[0] <= 0.7 * errors[1]
    assert fitted.report.first()[1:] == pytest.approx(errors, rel=1e-3)

    delay = F.when(is_holdout("id") & (F.col("on_ground") == "1"), 10_000).otherwise(0)
    delayed_fit = predict_time_to_landing(
        flights.withColumn("time", F.col("time") + delay), airports
    )
    delayed_predictions = {
        row[:2]: row[4] for row in collect_sorted_rows(delayed_fit.result)
    }
    assert [delayed_predictions[row[:2]] for row in rows] == pytest.approx(
        list(predicted)
    )


def test_aircraft_type_uses_speed_or_airline_with_majority_class_fallback(spark):
    def make_cruising_flight(id_, code, speed, **fields):
        return make_flight(
            id_,
            aircraft_code=code,
            ground_speed=speed,
            altitude=30_000,
            vertical_speed=0,
            **fields,
        )

    rows = [make_cruising_flight(f"jet{i}", "JET", 480 + i) for i in range(6)]
    rows += [
        make_cruising_flight(f"prop{i}", "PROP", 250 + i, airline_icao="HOP")
        for i in range(3)
    ]
    rows += [
        make_cruising_flight("?slow", "N/A", 251),
        make_flight("?hop", airline_icao="HOP", ground_speed="fast"),
        make_flight("?blank"),
    ]
    rows += [
        make_cruising_flight("?mislabelled", "GLIDER", 481, icao_24bit="A0"),
        make_flight("N/A"),
        make_flight("?untimed", None),
    ]
    predicted = predict_aircraft_types(create_df(spark, "flights", rows)).result.where(
        "id LIKE '?%'"
    )
    expected = {"?slow": "PROP", "?hop": "PROP", "?blank": "JET", "?mislabelled": "JET"}
    assert dict(collect_sorted_rows(predicted, "id", "predicted_code")) == expected


def test_destination_uses_touchdown_or_heading_with_majority_class_fallback(spark):
    def make_departure(id_, destination, heading):
        position = {"latitude": 0.5 * math.cos(math.radians(heading)), "longitude": 0}
        return make_flight(
            id_,
            route=f"HUB-{destination}",
            airline_icao="AAA",
            heading=heading,
            **position,
        )

    rows = [make_departure(f"north{i}f", "NTH", 0) for i in range(6)]
    rows += [make_departure(f"south{i}f", "STH", 180) for i in range(5)]
    rows += [
        make_flight(f"east{i}f", route="HUB-EST", on_ground=1, latitude=0, longitude=9)
        for i in range(5)
    ]
    rows += [
        make_departure("southbound0", "N/A", 180),
        make_flight("landed0", on_ground=1, latitude=0, longitude=-9),
    ]
    rows += [make_flight("blank0", latitude=95, heading="n/a")]
    airports = make_airports(
        ("HUB", 0, 0), ("NTH", 9, 0), ("STH", -9, 0), ("EST", 0, 9), ("WST", 0, -9)
    )
    predicted = predict_destinations(
        create_df(spark, "flights", rows), create_df(spark, "airports", airports)
    ).result
    expected = {"southbound0": "STH", "landed0": "WST", "blank0": "NTH"}
    assert (
        dict(
            collect_sorted_rows(
                predicted.where("is_test"), "id", "predicted_destination"
            )
        )
        == expected
    )


def test_rare_destination_can_be_predicted_without_heading(spark):
    rare_codes = [f"R{i:02}" for i in range(17)]
    rows = [
        make_flight(f"{code}{i}f", route=f"HUB-{code}", airline_icao="AAA")
        for code in rare_codes
        for i in range(2)
    ]
    rows += [make_flight(f"other{i}f", route=f"N/A-O{max(i, 2)}") for i in range(150)]
    rows += [make_flight("asked0", route="HUB-N/A", airline_icao="AAA")]
    airports = create_df(
        spark, "airports", make_airports(*((code, 0, 0) for code in rare_codes))
    )
    predicted = predict_destinations(
        create_df(spark, "flights", rows), airports
    ).result.where("is_test")
    assert collect_sorted_rows(predicted, "id", "predicted_destination") == [
        ("asked0", "R00")
    ]


def test_time_to_landing_learns_steady_approach_and_handles_missing_features(spark):
    rows = []
    for id_ in map(str, range(40)):
        approach = {"route": "FAR-END", "latitude": 0, "ground_speed": 600}
        rows += [
            make_flight(id_, 3_600 - 180 * step, longitude=step / 4, **approach)
            for step in range(1, 21)
        ]
        rows += [
            make_flight(id_, 3_600, on_ground=1),
            make_flight(id_, 3_700, on_ground=1),
        ]
    rows += [
        make_flight("0", 1, latitude="NaN", ground_speed="-inf"),
        make_flight("never lands"),
    ]
    fitted = predict_time_to_landing(
        create_df(spark, "flights", rows),
        create_df(spark, "airports", make_airports(("END", 0, 0))),
    )

    predicted = [
        seconds
        for (seconds,) in collect_sorted_rows(fitted.result, "predicted_seconds")
    ]
    assert len(predicted) == 40 * 20 + 1 and all(
        0 < seconds < math.inf for seconds in predicted
    )
    _, error, baseline_error = fitted.report.first()
    assert error < 0.1 * baseline_error


def test_flight_phase_clusters_are_compact_and_converged(spark, sample_dir):
    fitted = cluster_flight_phases(read_table(spark, sample_dir, "flights"))
    assignments = fitted.result.toPandas()
    features, labels = (
        np.repeat(assignments[name].to_numpy(), assignments.observations, 0)
        for name in (list(MOTION_COLUMNS), "cluster")
    )
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )

    assert (
        ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.35 * (scaled**2).sum()
    for cluster_id, size, *reported_means in collect_sorted_rows(fitted.report):
        assert [size, *reported_means] == pytest.approx(
            [(labels == cluster_id).sum(), *features[labels == cluster_id].mean(axis=0)]
        )


@pytest.mark.parametrize("altitudes", [[7], [1, 2, 3], [0, 1, 2, 2_000_000_000]])
def test_small_input_gets_one_cluster_per_distinct_feature_vector(spark, altitudes):
    rows = [
        make_flight(altitude=altitude, ground_speed=5, vertical_speed=0)
        for altitude in altitudes
    ] * 2
    clusters = collect_sorted_rows(
        cluster_flight_phases(create_df(spark, "flights", rows)).result, "cluster"
    )
    assert clusters == [(cluster_id,) for cluster_id in range(len(altitudes))]


# Ten degrees apart on the equator, on opposite sides of the antimeridian.
PACIFIC_AIRPORTS = make_airports(("WST", 0, 175), ("EST", 0, -175))


def make_eastbound_track(
    id_, latitude_fn, speed=450, altitude=35_000, steps=range(1, 40)
):
    """Build an eastbound track whose latitude is `latitude_fn(progress)`."""
    return [
        make_flight(
            id_,
            60 * step,
            route="WST-EST",
            latitude=latitude_fn(step / 40),
            longitude=(175 + step / 4 + 180) % 360 - 180,
            aircraft_code="T1",
            ground_speed=speed,
            altitude=altitude,
            vertical_speed=0,
        )
        for step in steps
    ]


def make_sine_arc(amplitude_deg):
    return lambda progress: amplitude_deg * math.sin(math.pi * progress)


@pytest.mark.parametrize(
    "south", [-0.8, -0.4], ids=["inside a band", "on the edge of a band"]
)
def test_synthetic_corridors_are_recovered_from_partial_tracks(spark, south):
    rng = random.Random(17)
    rows = []
    for i, amplitude in enumerate([1.6] * 12 + [south] * 6):
        observed_steps = rng.choice(
            [range(1, 40), range(1, 18), range(22, 40), range(3, 40, 7)]
        )
        rows += make_eastbound_track(
            f"f{i}",
            make_sine_arc(amplitude + rng.uniform(-0.1, 0.1)),
            steps=observed_steps,
        )
    result = find_route_corridors(
        create_df(spark, "flights", rows),
        create_df(spark, "airports", PACIFIC_AIRPORTS),
    )

    northern, southern = result.orderBy("corridor").collect()
    assert (northern.flights, southern.flights, northern.share) == (
        12,
        6,
        pytest.approx(2 / 3),
    )
    assert (northern.bow_km, southern.bow_km) == pytest.approx(
        (1.6 * 111.2, south * 111.2), abs=8
    )
    assert northern.spread_km < 15
    path = [
        tuple(map(float, point.split()))
        for point in northern.path.removeprefix("LINESTRING (")[:-1].split(", ")
    ]
    assert (path[0], path[-1]) == ((175, 0), (-175, 0))
    assert all(
        abs(latitude - make_sine_arc(1.6)((longitude - 175) % 360 / 10)) < 0.12
        for longitude, latitude in path
    )


def test_outliers_and_track_fragments_are_unassigned_and_form_no_corridor(spark):
    rows = [
        row
        for i in range(4)
        for row in make_eastbound_track(f"usual{i}", make_sine_arc(1 + i / 50))
    ]
    rows += make_eastbound_track("alone", make_sine_arc(-2)) + make_eastbound_track(
        "far off", lambda progress: 30, steps=[1, 2]
    )
    rows += [
        row
        for i in range(3)
        for row in make_eastbound_track(f"glimpse{i}", make_sine_arc(3.5), steps=[20])
    ]
    result = find_route_corridors(
        create_df(spark, "flights", rows),
        create_df(spark, "airports", PACIFIC_AIRPORTS),
    )
    assert collect_sorted_rows(
        result.selectExpr("corridor", "flights", "path IS NULL")
    ) == [(None, 5, True), (1, 4, False)]


def test_converged_route_skips_later_iterations_and_keeps_its_corridor(
    spark, monkeypatch
):
    tracks_per_iteration = []

    def materialize_and_record_count(tracks, **aggregations):
        materialized, metrics = materialize_and_measure(
            tracks, tracks=F.count("*"), **aggregations
        )
        tracks_per_iteration.append(metrics["tracks"])
        return materialized, metrics

    monkeypatch.setattr(
        "skytally.models.corridors.materialize_and_measure",
        materialize_and_record_count,
    )
    reverse_route = {"origin_airport_iata": "EST", "destination_airport_iata": "WST"}
    rows = [
        row | reverse_route
        for i in range(6)
        for row in make_eastbound_track(f"back{i}", make_sine_arc(1))
    ]
    rows += [
        row
        for i in range(3)
        for row in make_eastbound_track(f"usual{i}", make_sine_arc(1))
    ] + make_eastbound_track("alone", make_sine_arc(-2))
    result = find_route_corridors(
        create_df(spark, "flights", rows),
        create_df(spark, "airports", PACIFIC_AIRPORTS),
    )

    expected = [("EST", 1, 6), ("WST", None, 1), ("WST", 1, 3)]
    assert (
        collect_sorted_rows(result, "origin_airport_iata", "corridor", "flights")
        == expected
    )
    assert tracks_per_iteration == [10, 10, 4]


def test_real_corridors_meet_minimum_support_and_stay_near_route(spark, large_dir):
    result = find_route_corridors(*read_tables(spark, large_dir, "flights", "airports"))
    corridors = result.dropna(subset="corridor").collect()
    assert len(corridors) > 100
    assert all(
        row.flights >= 3 and abs(row.bow_km) <= row.route_km / 2 for row in corridors
    )


def test_extreme_outliers_are_ranked_by_severity(spark):
    rows = [
        row
        for i in range(17)
        for row in make_eastbound_track(f"usual{i}", make_sine_arc(1))
    ]
    rows += [
        row
        for speed in (900, 1_800, 3_600)
        for row in make_eastbound_track(f"at {speed}", make_sine_arc(1), speed=speed)
    ]
    scored = score_track_anomalies(
        create_df(spark, "flights", rows),
        create_df(spark, "airports", PACIFIC_AIRPORTS),
    ).where("score > 3")
    assert collect_sorted_rows(scored, "top_share", "id") == [
        (0.05, "at 3600"),
        (0.1, "at 1800"),
        (0.15, "at 900"),
    ]


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(19)
    rows = [make_flight("parked", on_ground=1)]
    for i in range(30):
        normal_profile = (
            make_sine_arc(rng.gauss(1, 0.1)),
            round(rng.gauss(450, 8)),
            rng.choice([34_000, 35_000, 36_000]),
        )
        rows += make_eastbound_track(f"usual{i}", *normal_profile)
    rows += make_eastbound_track(
        "shortcut", make_sine_arc(-0.2)
    ) + make_eastbound_track("slow", make_sine_arc(1), speed=300)
    rows += make_eastbound_track("low", make_sine_arc(1), altitude=22_000)
    scored = score_track_anomalies(
        create_df(spark, "flights", rows),
        create_df(spark, "airports", PACIFIC_AIRPORTS),
    )

    assert collect_sorted_rows(scored.where("score > 3"), "id", "reason") == [
        ("low", "altitude"),
        ("shortcut", "path"),
        ("slow", "speed"),
    ]
    assert collect_sorted_rows(scored.where("score IS NULL"), "id") == [("parked",)]
