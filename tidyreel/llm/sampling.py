"""Deterministic row sampling for training and evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 1 << 48


def in_fold(n_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null ids never match."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def balanced_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by ``doc_id`` hash, roughly balanced across ``label`` values.

    Labels with fewer rows than their quota are kept in full, and null labels are excluded. The
    sample and its order are independent of partitioning.
    """
    labelled = df.filter("label IS NOT NULL")
    class_sizes = labelled.groupBy("label").count().take(limit + 1)
    if len(class_sizes) > limit:
        raise ValueError(f"a sample of {limit} rows cannot cover more labels than that")
    if not class_sizes:
        return labelled
    labels, counts = map(list, zip(*class_sizes))
    class_size = F.map_from_arrays(F.lit(labels), F.lit(counts))[F.col("label")]
    rank = (
        F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS * class_size
    )
    return (
        labelled.filter(rank < limit / len(class_sizes))
        .orderBy(rank, *df.columns)
        .limit(limit)
    )
