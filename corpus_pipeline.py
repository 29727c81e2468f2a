"""Turns raw documents into packed training sequences: each stage is written as Parquet and read by the next.

Every stage but the last keeps the columns of its input, whatever their names. It gives an empty table for an empty one,
and treats repeated rows alike. The last stage returns one row per piece of text with its token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.decontaminate import benchmark_hits
from tallyho.llm.language import predict_languages
from tallyho.llm.packing import packed
from tallyho.llm.queries import tokenizer_file
from tallyho.llm.repeats import without_repeats
from tallyho.llm.scratch import row_key, stored
from tallyho.llm.shingle_join import similar_groups
from tallyho.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops null texts and texts without a letter, which are in no language; all others get one of the labelled languages.

    Without any label there is no language to choose from, and every text with a letter stays.
    """
    if docs.where(docs["lang"].isNotNull()).isEmpty():
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return predict_languages(docs, F.lit(True)).where("lang_pred <> 'und'").select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies, once if its row repeats.

    Documents without an id belong to no group and stay, as do null and blank texts.
    """
    first = similar_groups(docs).where("doc_id = component_id or component_id is null").select("row").distinct()
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), row_key(docs).alias("row"))
    return rows.join(first, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def repeats_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts out passages of 200 bytes or more that occur more than once; a document stays, even if little is left."""
    return without_repeats(docs, as_text=True).select(
        *(F.col("kept").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))


def benchmark_free(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    hits = benchmark_hits(docs, read_table(spark, folder, "benchmark")).select(F.col("row").alias("hit")).distinct()
    return docs.join(hits, row_key(docs) == hits["hit"], "left_anti")


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs what is left into sequences of at most 2048 tokens.

    The token ids of each piece are in ``ids``, as little-endian 32-bit words; a sequence is its pieces in order of ``offset``.
    """
    return packed(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language ID", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", repeats_removed),
    ("benchmark decontamination", benchmark_free),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies every stage to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
