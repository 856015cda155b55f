"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.sources.literals import create_literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "Two WORDS",
    "two words",
    "It's  we'll   I'd \n\n next \n line\r\n  end  ",
    "no-break   space \u3000  wide \x85  next \x1f  unit ▁ ▁  sign",
    "İstanbul ΟΔΟΣ ß ﬁ e \u0301 é 漢字かな 😀 𒀀 \x00 nul",
    "a <|endoftext|> b<|startoftext|>  <s> </s> <unk> <0x0A>",
    "12345 6.7 -8 ... !!! ?",
    "y" * 3_000,
]

# Three synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": "ka ri to mu".split(),
    "ak": "ak ir ot um".split(),
    "ru": "да ни ёж".split(),
}

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "score lang_pred label count id size token group root hash words place length offset start "
    "piece ids text_hash n_rows stays starts docs found row site layout kept a.b"
).split()


def make_random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random text. Texts from different seeds rarely share a phrase."""
    return " ".join(
        f"w{word_id}"
        for word_id in Random(seed).choices(range(vocabulary), k=num_words)
    )


def make_language_text(lang: str, seed: int, num_words: int = 30) -> str:
    """Generate random text in one of the languages in `SYLLABLES`."""
    rng = Random(seed)
    lengths = rng.choices([1, 2, 3], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def make_edge_case_rows(long_text_words: int = 20_000) -> list[tuple]:
    """Return rows with null, empty and long texts, null and extreme ids, and duplicate rows/ids."""
    extremes = [
        (-(2**63), "lowest id"),
        (2**63 - 1, make_random_text(0, long_text_words)),
    ]
    duplicates = [
        (50, "the same row twice"),
        (50, "the same row twice"),
        (50, "another text"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *extremes,
        *duplicates,
        (None, "no id at all"),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    df = create_literal_table(
        spark, list(rows), f"doc_id long, text string{extra_schema}"
    )
    return with_clashing_columns(df).coalesce(3)


def with_clashing_columns(table: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CLASHING_COLUMNS`."""
    return table.select("*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS])


def reference_split_words(text: str | None) -> list[bytes]:
    """Split the UTF-8 bytes on ASCII whitespace, lowercasing only A to Z."""
    return (text or "").encode().lower().split()
