"""Queries that load a data folder's feeds through each reader into the unified feed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footprint_mart.operators.cleaning import (
    nullify_non_finite_measures,
    get_valid_rows,
)
from footprint_mart.runtime import scratch_dir
from footprint_mart.sources.csv_files import read_delivery, write_feeds
from footprint_mart.sources.documents import filter_valid_documents, parse_documents
from footprint_mart.sources.lake import Lake
from footprint_mart.sources.tables import DataFolder


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds as CSV files with headers and read them back with their declared schemas."""
    delivery = write_feeds(
        DataFolder(spark, data_dir).feeds(), scratch_dir(spark, "delivery")
    )
    return get_valid_rows(read_delivery(spark, delivery))


def lake_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds as document collections and read them back with their declared schemas."""
    lake = Lake(spark, scratch_dir(spark, "lake"))
    feeds = DataFolder(spark, data_dir).feeds()
    lake.replace(
        {
            feed.name: nullify_non_finite_measures(df, feed)[feed.columns]
            for df, feed in feeds.described()
        }
    )
    return get_valid_rows(parse_documents(lake.documents(), literal_text=True))


def lake_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lake dump's loosely typed documents into typed feed rows."""
    return filter_valid_documents(DataFolder(spark, data_dir).lake_docs())
