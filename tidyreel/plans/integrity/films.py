"""Merge film updates and inserts into the stored catalogue and its search index."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import first_matching_label
from tidyreel.operators.constraints import build_violation_conditions
from tidyreel.operators.keys import assign_surrogate_keys, next_key
from tidyreel.operators.metrics import stack_metrics
from tidyreel.operators.reconcile import fingerprint_tables
from tidyreel.operators.writes import apply_changes, apply_defaults, stamp_last_update
from tidyreel.plans.rentals.catalogue import film_stems
from tidyreel.schemas import FILM
from tidyreel.sources.scratch import materialize, scratch_scope
from tidyreel.sources.warehouse import Warehouse

FILMS = FILM.name
FILM_TERMS = "film_terms"
REFUSED_FILM_CHANGES = "refused_film_changes"


class FilmChanges(NamedTuple):
    """A batch of film changes. Each DataFrame contains only the columns that its changes supply.

    Attributes:
        updates: Partial updates, with at most one row per ``film_id``.
        inserts: New films without ids, ordered by a unique integer ``change_id``.
    """

    updates: DataFrame
    inserts: DataFrame


def merge_film_changes(
    warehouse: Warehouse, batch: FilmChanges, run_time: datetime
) -> bool:
    """Merge a batch into the warehouse's ``film`` table and publish it with ``film_terms``.

    Updates preserve the existing values of omitted columns. Inserts get column defaults and the
    next surrogate key. Changes that reference an unknown film, or whose resulting row violates a
    constraint, are written to ``refused_film_changes`` instead. The merge is idempotent: it returns
    False without writing if the batch has already been merged.
    """
    batch_fingerprint = f"films: {fingerprint_tables(*batch)}"
    if warehouse.current().has_finished(batch_fingerprint):
        return False

    with scratch_scope(warehouse.spark), warehouse.publish() as draft:
        films = draft.read(FILMS)
        validated = materialize(_validate_changes(films, batch, run_time))
        draft.append(REFUSED_FILM_CHANGES, validated.filter("reason IS NOT NULL"))

        accepted = validated.filter("reason IS NULL")
        first_id = films.agg(next_key("film_id")).first()[0]
        inserts = accepted.filter("op = 'insert'").drop("film_id")
        inserts_with_ids = assign_surrogate_keys(
            inserts, "film_id", ["change_id"], first_id
        )
        upserts = materialize(
            accepted.filter("op = 'update'").unionByName(inserts_with_ids)
        )
        films = draft.replace(
            FILMS, apply_changes(films, upserts, ["film_id"], F.lit(False))
        )

        if FILM_TERMS in draft.table_names():
            unchanged_terms = draft.read(FILM_TERMS).join(
                upserts, "film_id", "left_anti"
            )
            draft.replace(FILM_TERMS, unchanged_terms.unionByName(film_stems(upserts)))
        else:
            draft.replace(FILM_TERMS, film_stems(films))
        draft.finish(batch_fingerprint)
    return True


def read_films_with_terms(warehouse: Warehouse) -> DataFrame:
    """Return the stored films, each with a sorted array of its search ``terms``."""
    release = warehouse.current()
    terms = F.sort_array(F.collect_list("term")).alias("terms")
    terms_by_film = release.read(FILM_TERMS).groupBy("film_id").agg(terms)
    films = release.read(FILMS).join(terms_by_film, "film_id", "left")
    return films.withColumn("terms", F.coalesce("terms", F.array()))


def _validate_changes(
    films: DataFrame, batch: FilmChanges, run_time: datetime
) -> DataFrame:
    """Expand each change to a full, timestamped row with a rejection ``reason`` (null if valid)."""
    updated_columns = [name for name in batch.updates.columns if name != "film_id"]
    existing = films.drop(*updated_columns).withColumn("is_known", F.lit(True))
    changes_by_op = {
        "update": batch.updates.join(existing, "film_id", "left"),
        "insert": apply_defaults(batch.inserts, FILM, run_time).withColumn(
            "is_known", F.lit(True)
        ),
    }
    changes_by_op["update"] = changes_by_op["update"].withColumn(
        "change_id", F.col("film_id")
    )
    reason = first_matching_label(
        {"unknown film": F.isnull("is_known"), **_film_violation_conditions()}
    ).alias("reason")
    validated = {
        op: df.select("change_id", *FILM.names, reason)
        for op, df in changes_by_op.items()
    }
    return stamp_last_update(stack_metrics(validated, "op"), run_time)


def _film_violation_conditions() -> dict[str, Column]:
    """Return the film violation conditions, allowing null ids since inserts are assigned one later."""
    return {
        name: condition
        for name, condition in build_violation_conditions(FILM).items()
        if name != "missing film_id"
    }
