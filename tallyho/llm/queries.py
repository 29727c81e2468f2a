"""The corpus operators applied to whole tables, each taking (spark, folder) with ``<table>.parquet`` in the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.collocations import collocations
from tallyho.llm.decontaminate import benchmark_hits
from tallyho.llm.hidden_markov import text_scores
from tallyho.llm.html_text import page_texts
from tallyho.llm.importance import importance_sample
from tallyho.llm.language import predict_languages
from tallyho.llm.nearest import nearest_vectors
from tallyho.llm.packing import packed
from tallyho.llm.quality import quality_verdicts
from tallyho.llm.repeats import without_repeats
from tallyho.llm.shingle_join import similar_groups
from tallyho.llm.token_records import read_records, write_records
from tallyho.llm.url_blocks import url_verdicts
from tallyho.session import run_folder
from tallyho.sources.tables import read_table

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_fold(docs: DataFrame, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the checksum of its id; rows without an id belong to none."""
    return F.coalesce(F.crc32(docs["doc_id"].cast("string")) % folds == fold, F.lit(False))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and its similarity."""
    return benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("row")


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token records, read back: place, length and checksum of each document's ids."""
    records = run_folder(spark, "token-records")
    write_records(read_table(spark, folder, "documents"), records, tokenizer_file(), end_id=2)
    return read_records(spark, records).select(
        "doc_id", "start", F.expr("cast(octet_length(ids) div 4 as bigint)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return packed(read_table(spark, folder, "documents"), tokenizer_file())


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a similarity of at least 0.8 over five-word shingles."""
    return similar_groups(read_table(spark, folder, "documents")).drop("row")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality_verdicts(read_table(spark, folder, "documents"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by ``URL_RULES`` and through aliases."""
    return url_verdicts(read_table(spark, folder, "pages"), URL_RULES)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of every document, learned from the labels of two folds in three."""
    docs = read_table(spark, folder, "documents")
    return predict_languages(docs, ~in_fold(docs, 3, 1)).select(
        "document.doc_id", (~F.col("training")).alias("held_out"), "lang_pred", "score")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What removing every repeated 200-byte string takes from each document, and a digest of the rest."""
    kept = without_repeats(read_table(spark, folder, "documents"), 200)
    return kept.select("document.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learned from six folds in seven."""
    docs = read_table(spark, folder, "documents")
    return text_scores(docs, ~in_fold(docs, 7, 2)).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest embeddings of every hundredth one, by Euclidean distance."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return collocations(read_table(spark, folder, "documents"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark texts."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
