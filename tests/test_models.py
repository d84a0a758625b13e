"""Validate the models against brute-force references and on held-out events."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from staymart.core.events import eligible_events
from staymart.models.components import compute_principal_components
from staymart.models.neighbours import find_nearest_neighbours, search_cells
from staymart.models.propensity import PropensityModel
from staymart.models.queries import VALIDATION_START
from staymart.models.recommendations import recommend_clusters
from staymart.models.segments import assign_stable_segments
from staymart.operators.frames import literal_table
from staymart.queries import QUERIES
from tests.support import create_df, make_train_row, to_sorted_tuples


def read_stored_features(data_dir: str) -> tuple[list[int], np.ndarray]:
    table = (
        pq.read_table(f"{data_dir}/destinations.parquet")
        .drop_null()
        .sort_by("srch_destination_id")
    )
    return table.column(0).to_pylist(), np.column_stack(table.columns[1:])


def create_features_df(spark, points: np.ndarray):
    return literal_table(
        spark,
        enumerate(points.tolist()),
        "destination_id bigint, features array<double>",
    )


def test_pca_matches_numpy_svd(spark, folder):
    ids, points = read_stored_features(folder)
    centred = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:3]])
    result = np.array(to_sorted_tuples(QUERIES["destination_pca"](spark, folder)))
    assert result[:, 0].tolist() == ids
    assert result[:, 1:4] == pytest.approx(centred @ axes.T, abs=1e-9)
    assert result[:, 4] == pytest.approx(
        (singular_values[:3] ** 2).sum() / (singular_values**2).sum()
    )


@pytest.mark.parametrize("copies", [1, 30])
def test_components_without_variance_are_zero(spark, copies):
    result_df = compute_principal_components(
        create_features_df(spark, np.full((copies, 5), 0.1))
    )
    assert to_sorted_tuples(result_df) == [
        (index, 0.0, 0.0, 0.0, None) for index in range(copies)
    ]


def assert_neighbour_recall(result_df, ids: list[int], points: np.ndarray) -> None:
    index_by_id = {destination: index for index, destination in enumerate(ids)}
    neighbours_by_id = defaultdict(list)
    columns = ("destination_id", "position", "neighbour_id", "distance")
    for destination, position, neighbour, distance in to_sorted_tuples(
        result_df, *columns
    ):
        neighbours_by_id[destination].append((distance, neighbour))
        assert position == len(neighbours_by_id[destination])
    k, hits = min(10, len(ids) - 1), []
    for destination in ids:
        distances = np.linalg.norm(points - points[index_by_id[destination]], axis=1)
        neighbours = neighbours_by_id[destination]
        assert neighbours == sorted(neighbours)
        assert (
            len(neighbours)
            == len({neighbour for _, neighbour in neighbours} - {destination})
            == k
        )
        assert all(
            distance == pytest.approx(distances[index_by_id[neighbour_id]], abs=1e-12)
            for distance, neighbour_id in neighbours
        )
        hits += [
            distance <= np.partition(distances, k)[k] + 1e-12
            for distance, _ in neighbours
        ]
    assert not hits or np.mean(hits) >= 0.94


def test_neighbours_of_realistic_destinations(spark, large_data_dir):
    assert_neighbour_recall(
        QUERIES["destination_neighbours"](spark, large_data_dir),
        *read_stored_features(large_data_dir),
    )


def test_neighbours_in_random_data_with_duplicates_outliers_and_small_tiles(spark):
    noise = np.random.default_rng(5).normal(size=(600, 40))
    points = np.vstack([noise, np.repeat(noise[:1], 300, axis=0), 1000 * noise[:3]])
    assert_neighbour_recall(
        find_nearest_neighbours(create_features_df(spark, points), tile_side=32),
        list(range(len(points))),
        points,
    )


@pytest.mark.parametrize(
    "points",
    [np.ones((1, 3)), np.ones((15, 3)), np.eye(4)],
    ids=["one", "all_equal", "few"],
)
def test_neighbours_of_very_few_vectors(spark, points):
    assert_neighbour_recall(
        find_nearest_neighbours(create_features_df(spark, points)),
        list(range(len(points))),
        points,
    )


def test_candidate_pair_ratio_decreases_as_clustered_data_grows(spark):
    rng, pair_ratios = np.random.default_rng(1), []
    for num_clusters in (20, 320):
        centroids = np.repeat(10 * rng.normal(size=(num_clusters, 16)), 20, axis=0)
        searches_df = search_cells(
            create_features_df(spark, centroids + rng.normal(size=centroids.shape)),
            places=11,
        )
        pair_ratios.append(
            searches_df.selectExpr("sum(compared) / pow(count(*), 2)").first()[0]
        )
    assert pair_ratios[1] < min(pair_ratios[0] / 2, 0.2)


def assert_stable_segments(result_df, points: np.ndarray) -> None:
    _, segments, actual_distances = np.array(
        to_sorted_tuples(result_df, "destination_id", "segment", "centre_distance")
    ).T
    segments, num_distinct = segments.astype(int), len(np.unique(points, axis=0))
    assert sorted(set(segments)) == list(range(min(8, num_distinct)))
    assert len(np.unique(np.column_stack([points, segments]), axis=0)) == num_distinct
    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert actual_distances == pytest.approx(
        distances[np.arange(len(points)), segments], abs=1e-9
    )
    assert np.mean(actual_distances <= distances.min(axis=1) + 1e-9) >= 0.99


@pytest.mark.parametrize(
    "points",
    [
        np.ones((5, 2)),
        np.repeat(np.eye(3), 20, axis=0),
        np.array([[0.0]] * 200 + [[100.0**power] for power in range(8)]),
    ],
    ids=["all_equal", "three_vectors", "outliers"],
)
def test_segments_of_degenerate_vectors(spark, points):
    assert_stable_segments(
        assign_stable_segments(create_features_df(spark, points)), points
    )


def mean_reciprocal_rank(rankings, bookings) -> float:
    reciprocal_ranks = (
        1 / (rankings[destination].index(cluster) + 1)
        for destination, cluster in bookings
        if cluster in rankings[destination]
    )
    return sum(reciprocal_ranks) / len(bookings)


def test_holdout_events_do_not_leak_into_recommendations(spark):
    train_rows = [
        make_train_row(hotel_cluster=1, is_booking=1),
        make_train_row(hotel_cluster=2),
        make_train_row(hotel_cluster=2, cnt=2),
    ]
    booking = make_train_row("2014-07-01 00:00:00", srch_destination_id=5, is_booking=1)
    holdout_rows = [booking | {"hotel_cluster": cluster} for cluster in (2, 9)]
    result_df = recommend_clusters(
        eligible_events(create_df(spark, train_rows + holdout_rows)),
        VALIDATION_START,
        booking_weights=[3],
    )
    # The unseen destination falls back to the most frequent clusters overall, never its held-out cluster 9.
    assert to_sorted_tuples(result_df) == [
        (5, 1, 2, 0.5),
        (5, 2, 1, 0.5),
        (800, 1, 1, 0.5),
        (800, 2, 2, 0.5),
    ]


@pytest.mark.parametrize("booked_later, expected", [(1, [1, 2]), (2, [2, 1])])
def test_selects_best_scoring_booking_weight(spark, booked_later, expected):
    clicks = [
        make_train_row("2013-05-01 10:00:00", user_id=user, hotel_cluster=2)
        for user in range(10)
    ]
    bookings = [
        make_train_row("2013-05-01 10:00:00", hotel_cluster=1, is_booking=1),
        make_train_row("2014-06-01 10:00:00", hotel_cluster=booked_later, is_booking=1),
    ]
    result_df = recommend_clusters(
        eligible_events(create_df(spark, clicks + bookings)), VALIDATION_START
    )
    assert to_sorted_tuples(result_df, "position", "hotel_cluster", "test_score") == [
        (1, expected[0], None),
        (2, expected[1], None),
    ]


def test_rare_channel_gets_its_own_coefficient(spark):
    common_rows = [
        make_train_row(user_id=user, is_booking=int(user % 10 == 0))
        for user in range(12_000)
    ]
    rare_rows = [
        make_train_row(user_id=user, channel=10**12, is_booking=1) for user in range(10)
    ]
    model = PropensityModel.fit(
        eligible_events(create_df(spark, common_rows + rare_rows))
    )
    searches_df = eligible_events(
        create_df(
            spark, [make_train_row(channel=channel) for channel in (9, 5, 10**12)]
        )
    )
    scores = dict(
        to_sorted_tuples(searches_df.select("channel", model.probability().alias("p")))
    )
    assert scores[10**12] > 1.2 * scores[5] > scores[9]


@pytest.mark.parametrize(
    "outcomes",
    [[], [0] * 20, [1] * 20, [0, 1] * 200],
    ids=["none", "clicks", "bookings", "separable"],
)
def test_propensity_is_valid_probability_for_edge_case_training_and_scoring_data(
    spark, outcomes
):
    train_rows = [
        make_train_row(user_id=user, is_booking=outcome, is_mobile=outcome)
        for user, outcome in enumerate(outcomes)
    ]
    model = PropensityModel.fit(eligible_events(create_df(spark, train_rows)))
    searches = [
        make_train_row(user_id=0, is_mobile=1),
        make_train_row(user_id=1, is_mobile=1, cnt=99, is_booking=1),
        make_train_row(user_id=2),
        make_train_row(user_id=3, channel=2**62, srch_adults_cnt=-4, srch_ci="soon"),
        {"user_id": 4, "date_time": "2014-08-01 00:00:00"},
    ]
    scores = dict(
        to_sorted_tuples(
            eligible_events(create_df(spark, searches)).select(
                "user_id", model.probability().alias("p")
            )
        )
    )
    assert len(scores) == 5 and all(
        0 < probability < 1 for probability in scores.values()
    )
    assert scores[0] == scores[1] >= scores[2]
