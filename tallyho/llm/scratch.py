"""Intermediate tables in the shared folder, so a lost executor never costs more than its running tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and reads it back."""
    folder = run_folder(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_or_empty(docs: DataFrame, text: str = "text") -> Column:
    return F.coalesce(docs[text].cast("string"), F.lit(""))


def row_key(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Column:
    """A 64-bit key of a row's id and text: rows with a repeated id stay apart, exact repeats of a row share it."""
    return F.xxhash64(docs[doc_id], docs[text])


def for_join(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A stored table of narrow rows as one side of a join: broadcast if it has at most ``most`` rows, else shuffled."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
