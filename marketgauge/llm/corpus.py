"""Shared helpers for normalizing document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import fits_broadcast
from marketgauge.runtime.workspace import materialize, save_step


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``, dropping rows with a null key.

    Keeps the row with the greatest ``order_by`` value, breaking ties by a hash of all columns. Keys are counted
    first so that only rows with duplicate keys are shuffled, unless there are too many such keys to broadcast.
    """
    df = df.filter(F.col(key).isNotNull())
    dup_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if dup_keys.isEmpty():
        return df
    dup_keys = save_step(dup_keys)
    if not fits_broadcast(dup_keys):
        return _keep_max_row_per_key(df, key, order_by)
    unique_df, dup_df = (
        df.join(F.broadcast(dup_keys), df[key] == dup_keys[key], how)
        for how in ("anti", "semi")
    )
    return unique_df.union(materialize(_keep_max_row_per_key(dup_df, key, order_by)))


def _keep_max_row_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    sort_key = F.struct(order_by, F.xxhash64(F.struct("*").cast("string")))
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def select_texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id, with null texts replaced by empty strings."""
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )


def replace_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if present. Null texts stay null."""
    docs = docs.withColumn("text", F.when(F.col("text").isNotNull(), text))
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
