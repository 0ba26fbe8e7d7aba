"""Shared conventions and helpers for document operators.

Documents are rows with ``doc_id`` and ``text`` columns. Each operator selects the columns it needs
before adding its own, so extra input columns cannot cause name collisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_hash() -> Column:
    """Hash the text to distinguish rows with a null or duplicate ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, cleaned with ``sanitize_text``."""
    return docs.select(doc_id(), sanitize_text().alias("text"))


def filter_documents(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per ``doc_id`` and ``text_hash`` in ``selected_df``.

    Among rows with the same key, keep the one whose other columns sort first when cast to string.
    """
    # Plain non-null join keys let the join reuse the aggregation's shuffle of the texts.
    join_keys = ["id", "lacks_id", "text_hash"]
    id_cols = [F.zeroifnull(doc_id()), F.isnull("doc_id")]
    tiebreaker = F.struct(docs.colRegex("`(?!text$).*`")).cast("string")
    keyed_df = docs.select(*id_cols, text_hash(), F.struct("*"), tiebreaker).toDF(
        *join_keys, "row", "others"
    )
    deduplicated_df = keyed_df.groupBy(*join_keys).agg(
        F.min_by("row", "others").alias("row")
    )
    keys_df = selected_df.select(*id_cols, "text_hash").toDF(*join_keys)
    return deduplicated_df.join(keys_df, join_keys, "left_semi").select("row.*")
