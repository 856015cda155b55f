"""Film catalogue reports: casts, filmographies and full-text search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.contacts import full_name
from tidyreel.functions.stemming import ENGLISH_STOP_WORDS
from tidyreel.functions.text import capitalize, group_concat
from tidyreel.operators import fulltext

SEARCH_COLUMNS = ("title", "description")

# Stop words excluded from the unstemmed term index.
STOP_WORDS = "a an and at by for from in is of on or s the this to with".split()


def category_names() -> Column:
    """Return a film's distinct non-null category names."""
    return F.array_distinct(F.array_compact("categories"))


def explode_categories(films: DataFrame) -> DataFrame:
    """Explode each row into one row per ``category``, dropping films with no category."""
    return films.withColumn("category", F.explode(category_names()))


def film_list(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Return one row per category for each film that has a cast, with actor names as stored."""
    return _films_with_cast(film, film_actor, full_name())


def nicer_but_slower_film_list(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Like `film_list`, with actor names normalised to ``FirstLast``."""
    return _films_with_cast(
        film, film_actor, F.concat(capitalize("first_name"), capitalize("last_name"))
    )


def actor_info(film: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Format each actor's films as ``Category: title, title, Category: title``, or null."""
    roles = explode_categories(
        film_actor.select("actor_id", "film_id").join(film, "film_id")
    )
    titles_by_category = roles.groupBy("actor_id", "category").agg(
        group_concat("title").alias("titles")
    )
    category_entry = F.concat_ws(": ", "category", "titles")
    filmographies = titles_by_category.groupBy("actor_id").agg(
        group_concat(category_entry, distinct=True).alias("film_info")
    )
    actors = film_actor.select("actor_id", "first_name", "last_name").distinct()
    return actors.join(filmographies, "actor_id", "left")


def film_terms(film: DataFrame) -> DataFrame:
    """Return ``(film_id, term, positions)`` for the words of each title and description."""
    return fulltext.fulltext_terms(film, "film_id", SEARCH_COLUMNS, STOP_WORDS)


def film_stems(film: DataFrame) -> DataFrame:
    """Like `film_terms`, with English stems as terms and all English stop words removed."""
    lexicon = fulltext.build_english_lexicon(film, SEARCH_COLUMNS)
    return fulltext.build_stemmed_index(
        film, "film_id", SEARCH_COLUMNS, ENGLISH_STOP_WORDS, lexicon
    )


def film_search(
    film: DataFrame, terms: Sequence[str], phrase: Sequence[str]
) -> DataFrame:
    """Score the films that match any of the ``terms``, and flag those containing the ``phrase``."""
    return fulltext.search(
        film, ["film_id", "title"], SEARCH_COLUMNS, STOP_WORDS, terms, phrase
    )


def film_search_stemmed(film: DataFrame, query: str) -> DataFrame:
    """Return the films that match every stemmed term in ``query``, with their match counts."""
    return fulltext.search_all_stems(film, ["film_id", "title"], SEARCH_COLUMNS, query)


def _films_with_cast(
    film: DataFrame, film_actor: DataFrame, actor_name: Column
) -> DataFrame:
    actors_by_film = film_actor.groupBy("film_id").agg(
        group_concat(actor_name).alias("actors")
    )
    return explode_categories(film.join(actors_by_film, "film_id")).selectExpr(
        "film_id AS fid",
        "title",
        "description",
        "category",
        "rental_rate AS price",
        "film_length AS length",
        "rating",
        "actors",
    )
