"""Predict film categories with naive Bayes on title and description tokens.

Scoring is leave-one-out: the model is a table of counts, and each film's contribution is subtracted
when it is scored. A film's labels never affect its own prediction, so a mismatch is worth reviewing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.terms import tokens
from tidyreel.operators.lookup import join_aggregates
from tidyreel.plans.rentals.catalogue import SEARCH_COLUMNS, STOP_WORDS, category_names
from tidyreel.sources.scratch import materialize


def suggest_film_category(film: DataFrame) -> DataFrame:
    """Return ``(film_id, labelled, suggested_category)`` for each film.

    A film is scored against the categories that share at least one of its words, falling back to
    the largest category if there are none. The suggestion is null if no other film has a category.
    """
    films = materialize(
        film.select(
            "film_id",
            F.coalesce(category_names(), F.array()).alias("own"),
            F.array_except(tokens(*SEARCH_COLUMNS), F.lit(STOP_WORDS)).alias("words"),
        )
    ).withColumn("length", F.size("words"))
    film_words = films.select(
        "film_id", "own", "length", F.explode("words").alias("word")
    )
    vocab_size = film_words.select("word").distinct().count() + 1

    category = F.explode("own").alias("category")
    by_category = films.select("length", category).groupBy("category")
    category_sizes = materialize(
        by_category.agg(F.count("*").alias("films"), F.sum("length").alias("total"))
    )
    word_counts = (
        film_words.select("word", category).groupBy("word", "category").count()
    )
    category_stats = F.collect_list(
        F.struct("category", "count", "films", "total")
    ).alias("usage")
    model = (
        join_aggregates(word_counts, category_sizes, "category")
        .groupBy("word")
        .agg(category_stats)
    )

    # Repartition by film before exploding the categories, so aggregating needs no further shuffle.
    matched_words = join_aggregates(film_words, model, "word").repartition("film_id")
    word_stats = matched_words.select("film_id", "own", "length", F.inline("usage"))
    is_own_category = _own_category_indicator(F.col("category"))
    # With Laplace (add-one) smoothing, words absent from a category contribute zero to the sum.
    log_posterior = F.sum(F.log1p(F.col("count") - is_own_category)) + F.max(
        F.log1p(F.col("films") - is_own_category)
        - F.col("length")
        * F.log(F.col("total") - is_own_category * F.col("length") + vocab_size)
    )
    by_film_category = word_stats.filter(F.col("count") > is_own_category).groupBy(
        "film_id", "category"
    )
    predictions = (
        by_film_category.agg(F.round(-log_posterior, 6).alias("surprise"))
        .groupBy("film_id")
        .agg(F.min_by("category", F.struct("surprise", "category")).alias("best"))
    )
    return (
        films.join(predictions, "film_id", "left")
        .withColumn("leading", _top_categories(category_sizes))
        .select(
            "film_id",
            (F.size("own") > 0).alias("labelled"),
            F.coalesce("best", _largest_category("leading")).alias(
                "suggested_category"
            ),
        )
    )


def _top_categories(category_sizes: DataFrame) -> Column:
    """Return the categories whose film count is within one of the maximum.

    No other category can be the largest after leaving one film out.
    """
    candidates = category_sizes.filter(
        F.col("films") >= category_sizes.agg(F.max("films")).scalar() - 1
    )
    return candidates.agg(F.collect_list(F.struct("films", "category"))).scalar()


def _largest_category(sizes_column: str) -> Column:
    """Return the category with the most films, excluding the current film."""
    sort_keys = F.transform(
        sizes_column,
        lambda entry: entry.withField(
            "films", _own_category_indicator(entry["category"]) - entry["films"]
        ),
    )
    return F.array_min(F.filter(sort_keys, lambda key: key["films"] < 0))["category"]


def _own_category_indicator(category: Column) -> Column:
    return F.array_contains("own", category).cast("int")
