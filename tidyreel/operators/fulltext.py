"""A term index and keyword search over the text columns of any table."""

from collections.abc import Collection, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyreel.functions.stemming import ENGLISH_STOP_WORDS, english_stem
from tidyreel.functions.terms import term_positions, tokens
from tidyreel.operators.filters import filter_computed
from tidyreel.sources.literals import create_literal_table
from tidyreel.sources.scratch import materialize

# Standard BM25 parameters: term frequency saturation (k1) and length normalisation (b).
_BM25_K1 = 1.2
_BM25_B = 0.75

_ONLY_STOP_WORDS_MESSAGE = "the search needs a term that is not a stop word"


def fulltext_terms(
    df: DataFrame, id_col: str, text_cols: Sequence[str], stop_words: Collection[str]
) -> DataFrame:
    """Return ``(id_col, term, positions)`` for each distinct term of each row."""
    return df.select(id_col, F.inline(term_positions(tokens(*text_cols), stop_words)))


def build_english_lexicon(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """Return ``(term, stem)`` for the table's vocabulary, stemming each word once."""
    return materialize(
        _extract_vocabulary(df, text_cols).withColumn(
            "stem", english_stem(F.col("term"))
        )
    )


def build_stemmed_index(
    df: DataFrame,
    id_col: str,
    text_cols: Sequence[str],
    stop_words: Collection[str],
    lexicon: DataFrame,
) -> DataFrame:
    """Like `fulltext_terms`, with each term replaced by its stem if ``lexicon`` has one."""
    terms = df.select(id_col, F.posexplode(tokens(*text_cols)).alias("index", "term"))
    filtered = terms.filter(~F.col("term").isin(*stop_words))
    stemmed = filtered.join(lexicon.filter("stem != term"), "term", "left")
    return stemmed.groupBy(id_col, F.coalesce("stem", "term").alias("term")).agg(
        F.sort_array(F.collect_list(F.col("index") + 1)).alias("positions")
    )


def search_all_stems(
    df: DataFrame, output_cols: Sequence[str], text_cols: Sequence[str], query: str
) -> DataFrame:
    """Return ``output_cols`` and ``mentions`` for the rows that match every stem in ``query``.

    Each stem is first expanded to its word forms, so the documents are only filtered and never
    joined or shuffled. The stemmer's suffix rules bound the number of forms.
    """
    query_df = create_literal_table(df.sparkSession, [(query,)], "words string")
    query_terms = _extract_vocabulary(query_df, ["words"]).filter(
        ~F.col("term").isin(ENGLISH_STOP_WORDS)
    )
    stem_expr = english_stem(F.col("term")).alias("stem")
    terms_by_stem = {row.stem: [] for row in query_terms.select(stem_expr).collect()}
    if not terms_by_stem:
        raise ValueError(_ONLY_STOP_WORDS_MESSAGE)

    # Prefilter on the first letter, which stemming never changes.
    candidates = _extract_vocabulary(df, text_cols).filter(
        F.substring("term", 1, 1).isin([stem[0] for stem in terms_by_stem])
    )
    for row in filter_computed(
        candidates.select("term", stem_expr), F.col("stem").isin(*terms_by_stem)
    ).collect():
        terms_by_stem[row.stem].append(row.term)
    stem_freqs = [
        sum(map(_term_frequency, terms), F.lit(0).cast("long"))
        for terms in terms_by_stem.values()
    ]
    doc_stats = df.withColumn("_words", tokens(*text_cols)).select(
        *output_cols, F.array(stem_freqs).alias("_hits")
    )
    mentions = sum(F.col("_hits")[index] for index in range(len(stem_freqs)))
    matches = filter_computed(doc_stats, F.array_min("_hits") > 0)
    return matches.select(*output_cols, mentions.alias("mentions"))


def search(
    df: DataFrame,
    output_cols: Sequence[str],
    text_cols: Sequence[str],
    stop_words: Collection[str],
    terms: Sequence[str],
    phrase: Sequence[str],
) -> DataFrame:
    """Compute BM25 scores for the rows that contain at least one of the lower-case ``terms``.

    Returns ``output_cols``, ``matched_terms``, ``score`` and ``has_phrase``, which is true if the
    words of ``phrase`` appear consecutively. The text columns are read once and not shuffled.
    """
    query_terms = [term for term in dict.fromkeys(terms) if term not in stop_words]
    if not query_terms:
        raise ValueError(_ONLY_STOP_WORDS_MESSAGE)
    padded_text = F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" "))
    doc_stats = materialize(
        df.withColumn("_words", tokens(*text_cols)).select(
            *output_cols,
            F.size(F.filter("_words", lambda word: ~word.isin(*stop_words))).alias(
                "_length"
            ),
            padded_text.contains(f" {' '.join(phrase)} ").alias("has_phrase"),
            *[
                _term_frequency(term).alias(f"_hits{index}")
                for index, term in enumerate(query_terms)
            ],
        )
    )
    term_freqs = [F.col(f"_hits{index}") for index in range(len(query_terms))]
    doc_count, mean_length, *doc_freqs = doc_stats.agg(
        F.count("*"), F.avg("_length"), *[F.count_if(tf > 0) for tf in term_freqs]
    ).first()

    relative_length = F.col("_length") / (mean_length or 1.0)
    length_norm = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_length)
    score = sum(
        log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
        * (_BM25_K1 + 1)
        * tf
        / (tf + length_norm)
        for tf, doc_freq in zip(term_freqs, doc_freqs)
    )
    matched_terms = sum((tf > 0).cast("int") for tf in term_freqs)
    return doc_stats.filter(matched_terms > 0).select(
        *output_cols,
        matched_terms.alias("matched_terms"),
        score.alias("score"),
        "has_phrase",
    )


def _extract_vocabulary(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    return df.select(F.explode(tokens(*text_cols)).alias("term")).distinct()


def _term_frequency(term: str) -> Column:
    return F.size("_words") - F.size(F.array_remove("_words", term))
