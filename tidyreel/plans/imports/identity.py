"""Entity resolution: find orders from the same person that exact deduplication misses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import all_not_null
from tidyreel.functions.text import blank_to_null, lower_case
from tidyreel.operators import linkage
from tidyreel.operators.filters import filter_computed
from tidyreel.operators.fuzzy import near_pairs
from tidyreel.operators.graph import assign_connected_components
from tidyreel.operators.lookup import join_aggregates
from tidyreel.plans.imports.cleansing import CONTACT_KEY, RECENCY_ORDER
from tidyreel.sources.scratch import materialize

MATCH_FIELDS = ("full_name", "email", "phone", "age", "city")

_NAMES = ("first_name", "last_name")


def find_near_duplicate_emails(orders: DataFrame) -> DataFrame:
    """Return pairs of emails that share a full name and have an edit distance of at most two."""
    eligible_orders = filter_computed(orders, all_not_null([*_NAMES, "email"]))
    pairs = near_pairs(eligible_orders, "email", ["full_name"])
    return pairs.toDF("full_name", "email_a", "email_b", "distance")


def build_identity_clusters(orders: DataFrame) -> DataFrame:
    """Cluster orders that are linked, directly or transitively, by a shared email or phone."""
    members = _with_cluster(orders.select("staging_id", *CONTACT_KEY))
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return join_aggregates(members, cluster_sizes, "cluster_id").select(
        "staging_id", *cluster_sizes.columns
    )


def build_golden_records(orders: DataFrame) -> DataFrame:
    """Merge each identity cluster into one record with the latest valid value of each field.

    Invalid orders contribute their valid fields. ``orders`` must have standardized cities.
    """
    attributes = orders.select(
        *RECENCY_ORDER,
        *CONTACT_KEY,
        "age",
        _complete_name().alias("full_name"),
        F.when(F.col("matched"), F.col("city")).alias("city"),
    )
    clusters = _with_cluster(attributes).groupBy("cluster_id")
    return clusters.agg(
        F.count("*").alias("row_count"),
        *[_latest_non_null(field).alias(field) for field in MATCH_FIELDS],
        F.max("order_date").alias("last_order_date"),
        F.count_if("first_with_email").alias("email_count"),
        F.count_if("first_with_phone").alias("phone_count"),
    )


def find_probable_matches(orders: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each order's best match and the probability that both belong to the same person.

    Field agreement weights are learned from the orders themselves. An email or phone is
    down-weighted as more distinct names share it, so placeholder values carry almost no weight.
    Orders whose best match scores below ``threshold`` are omitted.
    """
    records = materialize(
        orders.select(
            "staging_id",
            _complete_name().alias("full_name"),
            *CONTACT_KEY,
            "age",
            lower_case(blank_to_null("city_raw")).alias("city"),
        )
    )
    records = materialize(_with_contact_trust(records))
    groups = materialize(
        linkage.find_agreement_groups(records, "staging_id", MATCH_FIELDS)
    )
    pattern_counts = linkage.count_patterns(groups, records.count(), len(MATCH_FIELDS))
    model = linkage.fit_match_model(pattern_counts, MATCH_FIELDS)
    matches = linkage.find_best_matches(records, "staging_id", groups, model, threshold)
    return matches.withColumnRenamed("match_id", "match_staging_id")


def _with_cluster(orders: DataFrame) -> DataFrame:
    return assign_connected_components(
        materialize(orders), "staging_id", CONTACT_KEY, "cluster_id"
    )


def _complete_name() -> Column:
    return F.when(all_not_null(_NAMES), F.col("full_name"))


def _latest_non_null(field: str) -> Column:
    return F.max_by(field, F.when(F.isnotnull(field), F.struct(*RECENCY_ORDER)))


def _with_contact_trust(records: DataFrame) -> DataFrame:
    """Add a trust weight for each email and phone, based on how many distinct names share it.

    The weight is 1 for one name, 0.5 for five and about 0.01 for 400. Values that occur in only one
    row cannot match, so they are set to null to skip the match search without changing the result.
    """
    trust_weight = 4 / (3 + F.greatest(F.count_distinct("full_name"), F.lit(1)))
    weighted = records
    for field in CONTACT_KEY:
        value_stats = records.groupBy(field).agg(
            trust_weight.alias(f"{field}_trust"), F.expr("count(*) > 1 AS shared")
        )
        # Force a sort-merge join: cardinality is near the row count, even if the compressed file is small.
        joined = join_aggregates(weighted.hint("merge"), value_stats, field, "left")
        weighted = joined.withColumn(field, F.when(F.col("shared"), F.col(field))).drop(
            "shared"
        )
    return weighted
