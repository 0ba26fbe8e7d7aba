"""Product entity resolution across renames, and category prediction from product names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footprint_mart.functions.text import (
    category_is_missing,
    first_matching_label,
    words,
)
from footprint_mart.operators.components import find_connected_components
from footprint_mart.operators.joins import join_on, join_group_aggregates
from footprint_mart.operators.picking import mode_per_key, first_per_key
from footprint_mart.runtime import materialize, union_by_name

# Products whose id is a multiple of this are held out to test the category model.
HOLD_OUT_EVERY = 5


def resolve_product_identities(*sources: DataFrame) -> DataFrame:
    """Assign a canonical id to product ids that share a name, directly or transitively.

    Each id is linked only to the minimum id for its name, so a name shared by many ids produces
    one edge per id rather than one per pair.
    """
    id_name_pairs = materialize(
        union_by_name(df.select("product_id", "product_name") for df in sources)
        .dropna()
        .distinct()
    )
    min_ids = id_name_pairs.groupBy("product_name").agg(
        F.min("product_id").alias("first_id")
    )
    edges = materialize(
        join_group_aggregates(id_name_pairs, min_ids, ["product_name"]).drop(
            "product_name"
        )
    )
    roots = find_connected_components(edges, "product_id", "first_id").toDF(
        "product_id", "root"
    )

    # Count each name only at its minimum id, so it is counted once per component.
    name_counts = edges.groupBy("product_id").agg(
        F.expr("count_if(product_id = first_id) AS names")
    )
    members = join_on(name_counts, roots, ["product_id"]).selectExpr(
        "product_id", "coalesce(root, product_id) AS canonical_id", "names"
    )
    component_stats = members.groupBy("canonical_id").agg(
        F.count("*").alias("group_ids"), F.sum("names").alias("group_names")
    )
    return join_group_aggregates(
        members.drop("names"), component_stats, ["canonical_id"]
    )


def _explode_name_words() -> Column:
    return F.explode(F.array_distinct(words("product_name"))).alias("word")


def compute_word_votes(train_df: DataFrame) -> DataFrame:
    """Compute a vote weight per category for each ``word`` in the training product names.

    The weight is the squared fraction of the word's products that belong to the category, smoothed
    by adding one to the denominator. This down-weights rare words and those spread across categories.
    """
    word_category_counts = materialize(
        train_df.select(_explode_name_words(), "category")
        .groupBy("word", "category")
        .agg(F.count("*").alias("products"))
    )
    word_totals = word_category_counts.groupBy("word").agg(
        F.sum("products").alias("all_products")
    )
    # Decimal sums are order-independent, so identical names get identical predictions.
    return join_group_aggregates(
        word_category_counts, word_totals, ["word"]
    ).selectExpr(
        "word",
        "category AS predicted_category",
        "CAST(pow(products / (all_products + 1), 2) AS DECIMAL(8, 7)) AS vote",
    )


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict the category of each uncategorised or held-out product from its name."""
    split_label = first_matching_label(
        {
            "missing": category_is_missing(),
            "test": F.col("product_id") % HOLD_OUT_EVERY == 0,
        },
        "train",
    )
    products = products.select(
        "product_id", "product_name", "category", split_label.alias("role")
    )
    train_df = products.filter("role = 'train'")
    inference_df = products.filter("role != 'train'")

    scores = (
        inference_df.select("product_id", _explode_name_words())
        .join(materialize(compute_word_votes(train_df)), "word")
        .groupBy("product_id", "predicted_category")
        .agg((-F.sum("vote")).alias("doubt"))
    )
    predictions = first_per_key(
        scores, ["product_id"], ["doubt", "predicted_category"]
    ).drop("doubt")
    fallback_category = (
        mode_per_key(train_df, [], "category").select("category").scalar()
    )
    return join_on(inference_df, predictions, ["product_id"]).withColumn(
        "predicted_category", F.coalesce("predicted_category", fallback_category)
    )
