"""Detect and remove benchmark contamination in training documents using only Spark expressions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
benchmark n-gram is ``window`` consecutive words of an item, or all words of a shorter item. The
n-gram hashes are broadcast and looked up at every document position, and each match is verified
against the n-gram's text. Only the matches are shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName, let
from tidyreel.llm.corpus import broadcast_if_small, join_on_text_key, text_key
from tidyreel.sources.scratch import materialize

WINDOW_WORDS = 10

# Larger benchmark n-gram tables fall back to a shuffle join, with the same result.
MAX_BROADCAST_BYTES = 128 << 20

_BYTES_PER_ENTRY = 64
_FIRST_WORD_BUCKETS = 1 << 20

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_SEPARATOR_RANGES = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find n-gram overlap between documents and a benchmark of ``(item_id, text)`` rows.

    Returns ``(doc_id, text_hash, n_words, n_hit, item_ids, starts, stops)``. ``n_hit`` counts the
    words covered by any matching n-gram. ``starts`` and ``stops`` (exclusive) are the 0-based word
    offsets of the contaminated spans, and ``item_ids`` is the sorted list of matching items.

    Null and empty texts have no words in either input, and long texts are never truncated.
    An item with a null id still matches but is not listed. Rows with the same id and text are
    deduplicated, and a null ``doc_id`` is treated as a regular id. An empty benchmark never matches.
    """
    ngrams = materialize(benchmark_windows(benchmark, window))
    entry_bytes = F.octet_length("test") + 8 * F.size("items") + _BYTES_PER_ENTRY
    can_broadcast = (ngrams.agg(F.sum(entry_bytes)).first()[0] or 0) <= broadcast_bytes
    ngram_lookup = ngrams.select(F.xxhash64("test").alias("hash"), "test", "items")

    is_match = F.col("words") == F.col("test")
    covered_positions = F.sequence("place", F.col("place") + F.col("length") - 1)
    matches_by_doc = (
        _document_windows(docs, ngrams)
        .join(
            F.broadcast(ngram_lookup) if can_broadcast else ngram_lookup, "hash", "left"
        )
        # Keep the first position so that documents without matches still produce a row.
        .filter(is_match | (F.zeroifnull("place") == 0))
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            _sorted_union(F.collect_list(F.when(is_match, covered_positions))).alias(
                "hit"
            ),
            _sorted_union(F.collect_set(F.when(is_match, F.col("items")))).alias(
                "item_ids"
            ),
        )
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    return matches_by_doc.select(
        "doc_id",
        "text_hash",
        F.col("n_words").cast("long"),
        F.size("hit").cast("long").alias("n_hit"),
        "item_ids",
        F.array_except("hit", next_positions).alias("starts"),
        F.array_except(next_positions, "hit").alias("stops"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, preserving all columns."""
    contaminated = find_contamination(docs, benchmark, window).filter("n_hit > 0")
    keys = broadcast_if_small(materialize(contaminated.select("doc_id", "text_hash")))
    return join_on_text_key(docs, keys, "left_anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated words and their leading separators from each text, keeping every row.

    Everything else is unchanged, including other columns and null texts.
    """
    contaminated = find_contamination(docs, benchmark, window).filter("n_hit > 0")
    spans = materialize(contaminated.select("doc_id", "text_hash", "starts", "stops"))

    def remove_spans(segments: Column) -> Column:
        starts = F.array_prepend("found.stops", 0)
        stops = F.array_append("found.starts", F.size(segments))
        clean_spans = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(segments, start + 1, stop - start),
        )
        return F.array_join(F.flatten(clean_spans), "")

    segment_pattern = F.lit(f"[{_SEPARATOR_RANGES}]*+[^{_SEPARATOR_RANGES}]*+")
    clean_text = let(
        F.regexp_extract_all("docs.text", segment_pattern, 0), remove_spans
    )
    text = F.when(F.isnull("found.starts"), F.col("docs.text")).otherwise(clean_text)
    result = join_on_text_key(docs, spans, "left").select(
        F.struct("docs.*").withField("text", text)
    )
    return result.toDF("row").select("row.*")


def normalized_words(text: ColumnOrName) -> Column:
    """Split text into normalised words. Null text returns an empty array."""
    normalized_text = F.translate(
        F.coalesce(text, F.lit("")),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return F.array_remove(F.split(normalized_text, " "), "")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram as ``test``, with its ``length``, ``opening`` and ``items``."""
    if window < 1:
        raise ValueError("a window must have at least one word")
    items = benchmark.select(
        "item_id", _evaluate_once(normalized_words("text").alias("all_words"))
    )
    positions = items.select(
        "*",
        F.least(F.size("all_words"), F.lit(window)).alias("length"),
        F.posexplode("all_words").alias("place", "word"),
    )
    return (
        positions.filter(_window_fits())
        .groupBy(
            _window_text().alias("test"),
            "length",
            _first_word_bucket().alias("opening"),
        )
        .agg(F.collect_set("item_id").alias("items"))
    )


def _document_windows(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return document windows with the same first-word bucket and length as a benchmark n-gram.

    Each document's first position is always kept. Short items add no cost where their first word
    is absent. The bucket table has at most `_FIRST_WORD_BUCKETS` rows for any benchmark size.
    """
    lengths_by_bucket = ngrams.groupBy("opening").agg(
        F.collect_set("length").alias("lengths")
    )
    positions = (
        docs.select(
            _evaluate_once(*text_key(), normalized_words("text").alias("all_words"))
        )
        .select("*", F.posexplode_outer("all_words").alias("place", "word"))
        .withColumn("opening", _first_word_bucket())
        .join(F.broadcast(lengths_by_bucket), "opening", "left")
        .filter(F.isnotnull("lengths") | (F.zeroifnull("place") == 0))
        .withColumn("length", F.explode_outer("lengths"))
    )
    windows = positions.select(
        "doc_id",
        "text_hash",
        F.size("all_words").alias("n_words"),
        "place",
        "length",
        F.when(_window_fits(), _window_text()).alias("words"),
    )
    # Hash positions without a window by doc_id to avoid skew in a shuffle join.
    join_key = F.when(F.isnull("words"), F.xxhash64("doc_id")).otherwise(
        F.xxhash64("words")
    )
    return windows.withColumn("hash", join_key)


def _window_text() -> Column:
    return F.array_join(F.slice("all_words", F.col("place") + 1, F.col("length")), " ")


def _window_fits() -> Column:
    return F.col("place") + F.col("length") <= F.size("all_words")


def _first_word_bucket() -> Column:
    return F.xxhash64("word").bitwiseAND(_FIRST_WORD_BUCKETS - 1)


def _evaluate_once(*columns: Column) -> Column:
    """Wrap columns in a generator so that Spark does not recompute them for each exploded row."""
    return F.inline(F.array(F.struct(*columns)))


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))
