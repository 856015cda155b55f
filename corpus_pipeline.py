"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus directory. The four
filter stages return a subset of their input rows unchanged, regardless of extra columns or text
length. Null and empty texts pass the toxicity filter and are dropped by the language filter.
Duplicate rows are removed by the near-duplicate filter. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tidyreel.llm.corpus import corpus_version, read_corpus
from tidyreel.llm.decontamination import drop_contaminated
from tidyreel.llm.jaccard import drop_near_duplicates
from tidyreel.llm.language import LanguageIdentifier
from tidyreel.llm.packing import pack_documents
from tidyreel.llm.queries import PACKING_END_ID, PACKING_TOKENIZER, SEQUENCE_TOKENS
from tidyreel.llm.tokenizing import tokenizer_file
from tidyreel.llm.toxicity import TOXICITY_THRESHOLD, ToxicityScorer
from tidyreel.session import build_session
from tidyreel.sources.scratch import new_scratch_path, scratch_scope
from tidyreel.sources.warehouse import Warehouse

# Low enough to keep bilingual texts, but above chance level for three or more languages.
MIN_LANGUAGE_SCORE = 0.4


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity scorer on the corpus's ``labels`` table and drop documents scored as toxic."""
    scorer = ToxicityScorer.fit(docs, read_corpus(spark, sf_dir, "labels"))
    return docs.filter(scorer.score("text") < TOXICITY_THRESHOLD)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``docs`` and drop those that clearly match no known language.

    If no document has a language label, only texts without letters are dropped.
    """
    return docs.filter(
        LanguageIdentifier.fit(docs).is_known("text", MIN_LANGUAGE_SCORE)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the corpus's ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token ids and positions in the packed sequences."""
    return pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the final stage's output.

    Each stage's output is published as a Parquet table named after the stage, in the ``output``
    warehouse or in scratch space, and read back for the next stage. A rerun with the same
    ``output`` resumes after the last completed stage, or starts over if the corpus has changed.
    """
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "pipeline"))
    docs = read_corpus(spark, sf_dir, "documents")
    version = corpus_version(spark, sf_dir, "documents", "labels", "benchmark")
    for name, stage in STAGES:
        if warehouse.current().marks.get(name) != version:
            with scratch_scope(spark), warehouse.publish() as transaction:
                transaction.replace(name, stage(spark, docs, sf_dir))
                transaction.marks[name] = version
        docs = warehouse.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description="Filter, deduplicate and pack a corpus.")
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the warehouse that receives one table per stage"
    )
    args = parser.parse_args()
    print(f"{run(build_session(), args.corpus, args.output).count()} pieces")


if __name__ == "__main__":
    main()
