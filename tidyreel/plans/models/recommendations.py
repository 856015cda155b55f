"""Recommend films with a latent class mixture model.

A customer's rentals depend on each film's popularity among customers of their primary store, and on
their latent class's affinity for that film. Classes are fitted across all stores by expectation
maximisation (EM), using joins and aggregations on distinct customer-film pairs. Customers of a
store tend to rent the same films, so rentals are partitioned into blocks by store, and film and
customer parameters are shuffled once per block rather than once per rental.

Customers with the same store and class share one ranked list. For a customer who has rented n
films, the top ten unseen films are always among its first n + 10 entries. This gives the exact top
ten without scoring each customer against the whole catalogue.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.clock import timestamp_ntz_lit
from tidyreel.operators.dedup import keep_latest
from tidyreel.operators.lookup import join_aggregates
from tidyreel.operators.ordered import row_number, scan_groups
from tidyreel.operators.ranking import top_per_group
from tidyreel.operators.slicing import get_hot_group_threshold
from tidyreel.plans.rentals.facts import join_rental_inventory
from tidyreel.sources.scratch import materialize, stores_only_result

NUM_LATENT_CLASSES = 16
ITERATIONS = 4

# Pseudocount that smooths each class's affinity for a film towards the baseline rental rate.
PRIOR_WEIGHT = 0.6

# Ranked lists are joined in pages of 2**4 films.
_PAGE_BITS = 4
_STORE_FILM_KEY = ["store_id", "film_id"]
_BLOCK_KEY = ["store_id", "block"]


@dataclass(frozen=True)
class _RentalBlocks:
    """Materialized aggregates of the distinct customer-film pairs, reused in every EM iteration.

    Attributes:
        histories: Array of rented film ids per block and customer.
        audiences: Array of customer ids per block and film.
        cells: Weighted rental count (``picks``) per store and film, across all classes.
    """

    histories: DataFrame
    audiences: DataFrame
    cells: DataFrame


def recommend_films(
    rental: DataFrame, inventory: DataFrame, cutoff: datetime, size: int = 10
) -> DataFrame:
    """Train on rentals before ``cutoff`` and return ``(customer_id, place, film_id, score)``.

    Films rented by customers of the same primary store score 1 plus the probability of being the
    customer's next rental. Other films are scored by their share of all renters, and serve as a
    fallback when a list would otherwise have fewer than ``size`` entries.
    """
    history = join_rental_inventory(
        rental.filter(F.col("rental_date") < timestamp_ntz_lit(cutoff)), inventory
    )
    rental_counts = materialize(
        history.groupBy("customer_id", *_STORE_FILM_KEY).count()
    )
    interactions = rental_counts.select("customer_id", "film_id").distinct()
    customers = materialize(
        _get_primary_stores(rental_counts).join(
            _count_rented_films(interactions), "customer_id"
        )
    )
    interactions = materialize(interactions.join(customers, "customer_id"))

    rentals = _partition_into_blocks(interactions, customers)
    affinities = _fit_latent_classes(customers, rentals)
    store_totals = _sum_affinities_by_store(rentals.cells, affinities)
    film_probs = materialize(
        _compute_film_probabilities(rentals.cells, affinities, store_totals)
    )
    posteriors = materialize(
        _compute_class_posteriors(customers, rentals, affinities, store_totals)
    )

    posterior_array = F.array(*_per_class_exprs("belief{k}"))
    predicted_class = (
        F.array_position(posterior_array, F.array_max(posterior_array)) - 1
    )
    store_scores = film_probs.select(
        *_STORE_FILM_KEY,
        F.posexplode(F.array(*_per_class_exprs("round(1 + chance{k}, 9)"))),
    )
    class_candidates = _get_top_candidates(
        posteriors.withColumn("taste", predicted_class.cast("int")),
        store_scores.toDF(*_STORE_FILM_KEY, "taste", "score"),
        ["store_id", "taste"],
        size,
    )

    films_per_store = film_probs.groupBy("store_id").agg(F.count("*").alias("choice"))
    fallback_customers = join_aggregates(customers, films_per_store, "store_id").filter(
        f"choice < seen + {size}"
    )
    popularity = interactions.groupBy("film_id").agg(
        (F.count("*") / (customers.count() + 1)).alias("score")
    )
    candidates = class_candidates.union(
        _get_top_candidates(fallback_customers, popularity, [], size)
    )

    unseen = (
        candidates.groupBy("customer_id", "film_id")
        .agg(F.max("score").alias("score"))
        .join(interactions, ["customer_id", "film_id"], "left_anti")
    )
    recommendations = top_per_group(unseen, ["customer_id"], _ranking_order(), size)
    return recommendations.select("customer_id", "place", "film_id", "score")


def _per_class_exprs(template: str) -> list[Column]:
    """Build one SQL expression per class. Scalar columns aggregate much faster than an array."""
    return [
        F.expr(template.format(k=class_id)) for class_id in range(NUM_LATENT_CLASSES)
    ]


def _ranking_order() -> list[Column]:
    return [-F.col("score"), F.col("film_id")]


def _get_primary_stores(rental_counts: DataFrame) -> DataFrame:
    store_counts = rental_counts.groupBy("customer_id", "store_id").agg(
        F.sum("count").alias("rentals")
    )
    return keep_latest(store_counts, ["customer_id"], ["rentals", "store_id"]).drop(
        "rentals"
    )


def _count_rented_films(interactions: DataFrame) -> DataFrame:
    return interactions.groupBy("customer_id").agg(F.count("*").alias("seen"))


def _partition_into_blocks(
    interactions: DataFrame, customers: DataFrame
) -> _RentalBlocks:
    """Hash each store's customers into task-sized blocks, salting long histories across several.

    Each history is weighted by the square root of its length, so the walk-in account cannot
    dominate a class.
    """
    block_size = get_hot_group_threshold(interactions.sparkSession)
    block_counts = customers.groupBy("store_id").agg(
        F.expr(f"ceil(sum(seen) / {block_size}) AS blocks")
    )
    block_id = F.expr(
        f"pmod(hash(customer_id) + pmod(hash(film_id), ceil(seen / {block_size})), blocks)"
    )
    with_block_counts = join_aggregates(
        interactions, materialize(block_counts), "store_id"
    )
    partitioned = with_block_counts.withColumn("block", block_id).repartition(
        *_BLOCK_KEY
    )
    films_by_customer = partitioned.groupBy(*_BLOCK_KEY, "customer_id").agg(
        F.collect_list("film_id").alias("ids")
    )
    customers_by_film = materialize(
        partitioned.groupBy(*_BLOCK_KEY, "film_id").agg(
            F.collect_list("customer_id").alias("ids"),
            F.expr("sum(1 / sqrt(seen)) AS picks"),
        )
    )
    store_film_counts = customers_by_film.groupBy(*_STORE_FILM_KEY).agg(
        F.sum("picks").alias("picks")
    )
    # Co-locate each film's rows so that partial aggregation does most of the work before a shuffle.
    rebalanced_counts = store_film_counts.hint("rebalance", "film_id")
    return _RentalBlocks(
        materialize(films_by_customer),
        customers_by_film,
        materialize(rebalanced_counts),
    )


def _sum_over_rentals(
    blocks: DataFrame, values: DataFrame, join_key: str, group_key: str
) -> DataFrame:
    """Sum ``values`` over each film's customers, or over each customer's films.

    Values are shuffled to their blocks first, then exploded per rental and pre-aggregated locally.
    """
    joined = join_aggregates(blocks, values, join_key).repartition(*_BLOCK_KEY)
    sums = [F.sum(name).alias(name) for name in values.columns if name != join_key]
    return joined.withColumn(group_key, F.explode("ids")).groupBy(group_key).agg(*sums)


@stores_only_result
def _fit_latent_classes(customers: DataFrame, rentals: _RentalBlocks) -> DataFrame:
    """Run EM, alternating between class posteriors and film affinities, and return the affinities."""
    initial_posteriors = _per_class_exprs(
        f"double(pmod(hash(customer_id), {NUM_LATENT_CLASSES}) = {{k}}) AS belief{{k}}"
    )
    affinities = _compute_affinities(
        customers.select("*", *initial_posteriors), rentals
    )
    for _ in range(1, ITERATIONS):
        affinities = materialize(affinities)
        posteriors = _compute_class_posteriors(
            customers,
            rentals,
            affinities,
            _sum_affinities_by_store(rentals.cells, affinities),
        )
        affinities = _compute_affinities(materialize(posteriors), rentals)
    return affinities


def _compute_affinities(posteriors: DataFrame, rentals: _RentalBlocks) -> DataFrame:
    """Compute the smoothed ratio of observed to expected rentals per class and film (M-step)."""
    weights = posteriors.select(
        "customer_id", *_per_class_exprs("belief{k} / sqrt(seen) AS picks{k}")
    )
    observed = _sum_over_rentals(rentals.histories, weights, "customer_id", "film_id")
    share_exprs = _per_class_exprs(
        "sum(belief{k} * sqrt(seen)) / sum(sqrt(seen)) AS share{k}"
    )
    class_shares = materialize(posteriors.groupBy("store_id").agg(*share_exprs))
    by_film = join_aggregates(rentals.cells, class_shares, "store_id").groupBy(
        "film_id"
    )
    expected = by_film.agg(*_per_class_exprs("sum(picks * share{k}) AS usual{k}"))
    affinity_sql = (
        f"(picks{{k}} + {PRIOR_WEIGHT}) / (usual{{k}} + {PRIOR_WEIGHT}) AS liking{{k}}"
    )
    return observed.join(expected, "film_id").select(
        "film_id", *_per_class_exprs(affinity_sql)
    )


def _sum_affinities_by_store(
    store_film_counts: DataFrame, affinities: DataFrame
) -> DataFrame:
    """Sum each class's film affinities per store, weighted by rental count.

    The result is materialized so that Spark knows its size before shuffling a larger table to join
    with it.
    """
    by_store = join_aggregates(store_film_counts, affinities, "film_id").groupBy(
        "store_id"
    )
    return materialize(
        by_store.agg(*_per_class_exprs("sum(picks * liking{k}) AS total{k}"))
    )


def _compute_film_probabilities(
    store_film_counts: DataFrame, affinities: DataFrame, store_totals: DataFrame
) -> DataFrame:
    """Compute the probability of renting each film, given the store and class."""
    joined = join_aggregates(
        join_aggregates(store_film_counts, affinities, "film_id"),
        store_totals,
        "store_id",
    )
    return joined.select(
        *_STORE_FILM_KEY, *_per_class_exprs("picks * liking{k} / total{k} AS chance{k}")
    )


def _compute_class_posteriors(
    customers: DataFrame,
    rentals: _RentalBlocks,
    affinities: DataFrame,
    store_totals: DataFrame,
) -> DataFrame:
    """Compute each customer's class posteriors (E-step). Baseline film popularity cancels out."""
    log_affinities = affinities.select(
        "film_id", *_per_class_exprs("ln(liking{k}) AS liked{k}")
    )
    customer_sums = _sum_over_rentals(
        rentals.audiences, log_affinities, "film_id", "customer_id"
    )
    joined = join_aggregates(
        customer_sums.join(customers, "customer_id"), store_totals, "store_id"
    )
    customer_columns = ["customer_id", "store_id", "seen"]
    log_likelihoods = joined.select(
        *customer_columns, *_per_class_exprs("liked{k} - seen * ln(total{k}) AS fit{k}")
    )
    with_max = log_likelihoods.withColumn(
        "best", F.greatest(*_per_class_exprs("fit{k}"))
    )
    return with_max.withColumn(
        "total", sum(_per_class_exprs("exp(fit{k} - best)"))
    ).select(
        *customer_columns, *_per_class_exprs("exp(fit{k} - best) / total AS belief{k}")
    )


def _get_top_candidates(
    customers: DataFrame, scores: DataFrame, segment_keys: Sequence[str], size: int
) -> DataFrame:
    """Return enough top-ranked films from each customer's segment to include ``size`` unseen ones."""
    ranked = scan_groups(scores, segment_keys, _ranking_order(), rank=row_number())
    max_rank = F.col("seen") + size
    if segment_keys:
        segment_limits = customers.groupBy(*segment_keys).agg(
            F.max(max_rank).alias("deepest")
        )
        ranked = ranked.join(segment_limits, list(segment_keys)).filter(
            "rank <= deepest"
        )
    ranked_pages = ranked.withColumn("page", F.shiftright("rank", _PAGE_BITS))
    customer_pages = customers.withColumn(
        "page",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.shiftright(max_rank, _PAGE_BITS))
        ),
    )
    candidates = customer_pages.join(ranked_pages, [*segment_keys, "page"]).filter(
        F.col("rank") <= max_rank
    )
    return candidates.select("customer_id", "film_id", "score")
