"""Search terms and their positions, computed per row so that indexing needs no shuffle."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidyreel.functions.logic import ColumnOrName, let
from tidyreel.functions.text import WORD_CHARACTERS, lower_case


def tokens(*texts: ColumnOrName) -> Column:
    """Split the texts into lowercase alphanumeric tokens, preserving order."""
    words = F.regexp_extract_all(
        F.concat_ws(" ", *texts), F.lit(f"[{WORD_CHARACTERS}]+"), 0
    )
    return F.transform(words, lower_case)


def term_positions(words: Column, stop_words: Collection[str] = ()) -> Column:
    """Return an array of ``(term, positions)``, sorted by term and excluding stop words.

    Positions are 1-based and assigned before stop word removal, so they may have gaps.
    """
    indexed_terms = F.transform(
        words,
        lambda word, index: F.struct(word.alias("term"), (index + 1).alias("position")),
    )
    filtered_terms = F.filter(
        indexed_terms, lambda entry: ~entry["term"].isin(*stop_words)
    )
    return let(F.sort_array(filtered_terms), _group_adjacent_terms)


def _group_adjacent_terms(entries: Column) -> Column:
    def get_group_start(entry: Column, index: Column) -> Column:
        return F.when(
            ~entry["term"].eqNullSafe(F.get(entries, index - 1)["term"]), index
        )

    def build_groups(starts: Column) -> Column:
        def build_group(start: Column, index: Column) -> Column:
            end = F.coalesce(F.get(starts, index + 1), F.size(entries))
            return F.struct(
                F.get(entries, start)["term"].alias("term"),
                F.slice(entries, start + 1, end - start)["position"].alias("positions"),
            )

        return F.transform(starts, build_group)

    return let(F.array_compact(F.transform(entries, get_group_start)), build_groups)
