"""Queries that run the corpus operators on a corpus folder with production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyreel.llm import (
    decontamination,
    jaccard,
    packing,
    style_tree,
    token_counts,
    token_files,
)
from tidyreel.llm.corpus import read_corpus
from tidyreel.llm.language import LanguageIdentifier
from tidyreel.llm.ngram_model import NgramModel
from tidyreel.llm.sampling import in_fold
from tidyreel.llm.tokenizing import tokenizer_file
from tidyreel.llm.toxicity import TOXICITY_THRESHOLD, ToxicityScorer
from tidyreel.sources.scratch import new_scratch_path

# Plain SQL equivalents, where they exist, in files named after each query.
SQL_DIR = Path(__file__).with_name("sql")

SEQUENCE_TOKENS = 4096

# Vocabulary files in the tokenizer folder and their end-of-document token ids.
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
TOKEN_COUNT_MODEL = "piece_bpe_32k.model"


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = style_tree.extract_main_text(read_corpus(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per document, the words overlapping benchmark passages and the items matched."""
    contamination = decontamination.find_contamination(
        read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files, then read back each document's offset, length and checksum."""
    docs = read_corpus(spark, folder, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file(FILE_TOKENIZER), FILE_END_ID
    )
    tokenized_docs = token_files.read_token_files(spark, output_dir)
    return tokenized_docs.select("doc_id", "start", "n_tokens", _ids_checksum())


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    docs = read_corpus(spark, folder, "documents")
    clusters = jaccard.cluster_near_duplicates(
        docs, shingle_words=3, threshold=0.9, count_links=True
    )
    return clusters.drop("text_hash")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's toxicity, with one fifth of the labels held out for evaluation."""
    docs = read_corpus(spark, folder, "documents")
    held_out = in_fold(5, 0)
    scorer = ToxicityScorer.fit(
        docs, read_corpus(spark, folder, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), scorer.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, with one quarter held out for evaluation."""
    docs = read_corpus(spark, folder, "documents")
    held_out = in_fold(4, 2)
    prediction_col = LanguageIdentifier.fit(docs.filter(~held_out)).identify("text")
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction_col.alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, splitting only those that exceed that length."""
    docs = read_corpus(spark, folder, "documents")
    tokenizer = tokenizer_file(PACKING_TOKENIZER)
    pieces = packing.split_into_pieces(docs, tokenizer, PACKING_END_ID, SEQUENCE_TOKENS)
    checksums = pieces.select("doc_id", "piece", "start", "length", _ids_checksum())
    return packing.pack_pieces(
        checksums, SEQUENCE_TOKENS, packing.estimate_pool_count(docs)
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens and the characters that fit within a 4,096-token limit."""
    prefix_counts = read_corpus(spark, folder, "documents").select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        token_counts.prefix_token_counts(
            "text", tokenizer_file(TOKEN_COUNT_MODEL)
        ).alias("counts"),
    )
    n_tokens = token_counts.total_tokens("counts")
    over_limit = n_tokens > SEQUENCE_TOKENS
    max_chars = token_counts.longest_prefix_within("counts", SEQUENCE_TOKENS)
    return prefix_counts.select(
        "doc_id",
        "n_bytes",
        n_tokens.cast("long").alias("n_tokens"),
        over_limit.alias("over_limit"),
        F.when(over_limit, max_chars)
        .otherwise(F.size("counts") - 1)
        .alias("chars_within_limit"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with an n-gram model fit on the corpus, holding out one seventh."""
    docs = read_corpus(spark, folder, "documents")
    held_out = in_fold(7, 2)
    model = NgramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _ids_checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
