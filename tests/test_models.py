"""Tests that the models beat simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    data_folder,
    order,
    collect_rows,
    run_sql,
    session_with_conf,
    make_table,
)
from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.plans.dates import LAST_QUARTER
from tidyreel.plans.imports.cleansing import clean_orders
from tidyreel.plans.imports.identity import find_probable_matches
from tidyreel.plans.models import categories, late_returns, queries, recommendations
from tidyreel.plans.rentals.catalogue import film_search_stemmed, film_stems
from tidyreel.schemas import FILM, STAGING_CUSTOMERS
from tidyreel.sources.tables import read_tables


@pytest.fixture(scope="module")
def large():
    return data_folder("sf0.1")


def films_by_customer(folder: str, comparison_op: str) -> dict[int, set[int]]:
    sql = f"""SELECT customer_id, list(film_id) FROM rental JOIN inventory USING (inventory_id)
        WHERE rental_date {comparison_op} TIMESTAMP '{LAST_QUARTER}' GROUP BY ALL"""
    return {
        customer: set(films) for customer, films in collect_rows(run_sql(folder, sql))
    }


def get_validated_recommendations(spark, folder: str) -> dict[int, set[int]]:
    """Return each customer's recommended films, after asserting that the lists are well formed."""
    history = films_by_customer(folder, "<")
    catalogue = set().union(*history.values())
    rankings = defaultdict(list)
    for customer, rank, film, score in sorted(
        collect_rows(queries.recommend_films(spark, folder))
    ):
        rankings[customer].append((-score, film))
        assert rank == len(rankings[customer]) and np.isfinite(score)
    assert all(entries == sorted(entries) for entries in rankings.values())
    recommended = {
        customer: {film for _, film in rankings[customer]} for customer in history
    }
    for customer, seen in history.items():
        expected_size = min(10, len(catalogue) - len(seen))
        assert (
            len((recommended[customer] & catalogue) - seen)
            == len(rankings[customer])
            == expected_size
        )
    return recommended


def test_late_return_model_meets_auc_threshold(spark, large):
    scored = queries.predict_late_returns(spark, large).dropna().toArrow().to_pandas()
    num_late = scored.was_late.sum()
    num_on_time = (~scored.was_late).sum()
    late_rank_sum = scored.late_probability.rank()[scored.was_late].sum()
    assert (late_rank_sum - num_late * (num_late + 1) / 2) / (
        num_late * num_on_time
    ) >= 0.72


def test_late_return_scores_ignore_returns_after_cutoff_and_default_to_half(
    spark, awkward
):
    rental, *dimensions = read_tables(
        spark, awkward, "rental", "inventory", "film"
    ).values()

    def predict(rentals):
        return late_returns.predict_late_returns(
            rentals, *dimensions, LAST_QUARTER
        ).drop("was_late")

    known_return = F.when(
        F.col("return_date") < timestamp_ntz_lit(LAST_QUARTER), F.col("return_date")
    )
    assert_rows(
        predict(rental.withColumn("return_date", known_return)),
        collect_rows(predict(rental)),
    )
    untrained_scores = predict(
        rental.where(F.col("rental_date") >= timestamp_ntz_lit(LAST_QUARTER))
    )
    assert {probability for _, probability in collect_rows(untrained_scores)} == {0.5}


def test_recommendations_get_over_twice_the_hits_of_popularity_baseline(spark, large):
    history = films_by_customer(large, "<")
    holdout = films_by_customer(large, ">=")
    renter_counts = Counter(film for films in history.values() for film in films)
    popular = sorted(renter_counts, key=lambda film: (-renter_counts[film], film))
    baseline = {
        customer: set(
            [film for film in popular[: len(seen) + 10] if film not in seen][:10]
        )
        for customer, seen in history.items()
    }

    def count_hits(recommended):
        return sum(
            len(films & holdout.get(customer, set()))
            for customer, films in recommended.items()
        )

    assert count_hits(get_validated_recommendations(spark, large)) > 2 * count_hits(
        baseline
    )


def test_recommendations_are_complete_for_customers_who_have_seen_most_films(
    splitting, awkward
):
    assert get_validated_recommendations(splitting, awkward)


def get_shuffle_write_bytes(spark) -> int:
    """Return the application's cumulative shuffle write size in bytes."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_recommender_training_does_not_shuffle_latent_vectors_per_rental(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    session = session_with_conf(spark, conf)
    num_customers = 1_000
    num_rentals = 30_000
    inventory = session.range(800).selectExpr(
        "id inventory_id", "id film_id", "id % 4 store_id"
    )
    rental = session.range(num_rentals).selectExpr(
        f"id % {num_customers} AS customer_id",
        "4 * pmod(hash(id), 200) + id % 4 AS inventory_id",
        "timestamp_ntz '2025-01-01' AS rental_date",
    )
    bytes_before = get_shuffle_write_bytes(session)
    recommended = collect_rows(
        recommendations.recommend_films(rental, inventory, LAST_QUARTER)
    )
    rental_vector_bytes = (
        8
        * recommendations.NUM_LATENT_CLASSES
        * recommendations.ITERATIONS
        * num_rentals
    )
    assert len(recommended) == 10 * num_customers
    assert get_shuffle_write_bytes(session) - bytes_before < rental_vector_bytes


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_customer_clusters_are_compact_and_converged(spark, scale):
    customers = (
        queries.cluster_customers(spark, data_folder(scale)).toArrow().to_pandas()
    )
    features = np.log1p(
        customers[["rentals", "recency_days", "total_paid"]].astype(float).clip(0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert distances[customers.index, customers.segment].sum() <= 0.3 * features.size


def test_demand_forecast_beats_recent_mean_baseline(spark, large):
    sql = """SELECT store_id, count(*) / 28 FROM rental JOIN inventory USING (inventory_id)
        WHERE DATE '2026-06-03' - rental_date::date BETWEEN 1 AND 28 GROUP BY ALL"""
    demand = queries.forecast_store_demand(spark, large).toArrow().to_pandas()
    recent_mean = demand.store_id.map(dict(collect_rows(run_sql(large, sql)))).fillna(0)
    assert (
        set(demand.groupby("store_id").size()) == {28} and (demand.forecast >= 0).all()
    )
    assert ((demand.forecast - demand.actual) ** 2).sum() <= 0.85 * (
        (recent_mean - demand.actual) ** 2
    ).sum()


def test_category_suggestions_meet_accuracy_threshold(spark, large):
    labels = dict(collect_rows(run_sql(large, "SELECT film_id, categories FROM film")))
    suggestions = collect_rows(queries.suggest_film_category(spark, large))
    assert len(suggestions) == len(labels)
    assert (
        np.mean(
            [pred in labels[film] for film, labelled, pred in suggestions if labelled]
        )
        >= 0.5
    )


def test_category_suggestion_does_not_leak_own_label(spark):
    films = [
        {"film_id": 1, "title": "Storm", "categories": ["Sea"]},
        {"film_id": 2, "title": ""},
    ]
    suggestions = categories.suggest_film_category(make_table(spark, FILM, *films))
    assert_rows(suggestions, [(1, True, None), (2, False, "Sea")])


@pytest.mark.parametrize(
    "model",
    [
        queries.predict_late_returns,
        queries.recommend_films,
        queries.cluster_customers,
        queries.forecast_store_demand,
        queries.suggest_film_category,
    ],
)
def test_models_accept_empty_tables(spark, empty, model):
    assert model(spark, empty).isEmpty()


def test_inflected_words_share_one_stem(spark):
    film = {
        "film_id": 1,
        "title": "The Chase",
        "description": "She chases what was chased.",
    }
    assert_rows(film_stems(make_table(spark, FILM, film)), [(1, "chase", [2, 4, 7])])


def test_stemmed_search_requires_all_query_stems(spark):
    titles = ["The Keeper Chased Keepers", "A Chase", "keeper's KEEPER", ""]
    films = make_table(
        spark, FILM, *({"film_id": n, "title": t} for n, t in enumerate(titles))
    )
    assert_rows(
        film_search_stemmed(films, "Chasing the keepers, keeper"), [(0, titles[0], 3)]
    )
    with pytest.raises(ValueError, match="stop word"):
        film_search_stemmed(films, "what of it")


@pytest.fixture(scope="module")
def matches(spark):
    rng = Random(3)

    # Synthetic customers. The first 100 order again with one field changed.
    def make_customer(index: int) -> dict:
        return {
            "last_name": f"name{rng.randrange(2000)}",
            "email": f"p{index}@mail.test",
            "phone": f"555{index:07}",
            "age": str(rng.randrange(18, 80)),
            "city": f"city{rng.randrange(20)}",
        }

    customers = [make_customer(index) for index in range(600)]
    for customer in customers[500:]:
        customer.update(email="none@till.test", phone="5000000000")
    orders = [order(index, **fields) for index, fields in enumerate(customers)]
    for index, fields in enumerate(customers[:100]):
        field = rng.choice(list(fields))
        orders.append(
            order(1000 + index, **fields | {field: make_customer(1000 + index)[field]})
        )

    # In each of four groups sharing a phone number, one customer orders again with a new email.
    for group_size in range(9, 13):
        group = [
            make_customer(100 * group_size + 2000 + n)
            | {"phone": f"544{group_size:07}"}
            for n in range(group_size)
        ]
        group.append(group[0] | {"email": f"home{group_size}@mail.test"})
        orders += [
            order(10_000 * group_size + index, **fields)
            for index, fields in enumerate(group)
        ]
    return collect_rows(
        find_probable_matches(
            clean_orders(make_table(spark, STAGING_CUSTOMERS, *orders))
        )
    )


def test_matching_links_returning_customers_and_ignores_placeholder_contacts(matches):
    is_correct = [
        abs(row_id - match_id) == 1000
        for row_id, match_id, _, _ in matches
        if row_id < 10_000
    ]
    assert sum(is_correct) >= 0.98 * 200 and np.mean(is_correct) >= 0.95


def test_phone_match_weight_decreases_gradually_as_more_names_share_it(matches):
    probs = np.array(
        [
            prob
            for row_id, *_, prob in sorted(matches)
            if row_id and row_id % 10_000 == 0
        ]
    )
    logit_drops = -np.diff(np.log(probs / (1 - probs)))
    assert (
        len(logit_drops) == 3
        and 0.25 > logit_drops[0] > logit_drops[1] > logit_drops[2] > 0
    )
