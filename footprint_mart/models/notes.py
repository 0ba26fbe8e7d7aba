"""Extract recurring themes from free-text meter notes and test their association with high energy.

Notes are split into phrases, and phrases that share vocabulary are clustered by label
propagation: each phrase takes the most common label of its words, and each word the most common
label of its phrases. Labels whose vocabularies still overlap substantially are then merged.

Voting prevents an ambiguous word from merging unrelated themes, and the number of themes is
inferred from the data. Each distinct phrase counts once, so rare themes are detected as easily as
common ones.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footprint_mart.functions.text import words
from footprint_mart.operators.cleaning import filter_non_negative, standardize
from footprint_mart.operators.components import find_connected_components
from footprint_mart.operators.joins import join_on, join_group_aggregates
from footprint_mart.operators.medians import compute_group_medians
from footprint_mart.operators.picking import (
    mode_per_key,
    first_per_key,
    max_row_per_key,
)
from footprint_mart.runtime import materialize, run_concurrently, write_measured
from footprint_mart.schemas import ENERGY

_PHRASE_BREAK = r"[.,;:!?()\r\n–—]|\s-\s"
_CONTENT_WORD = r"\p{L}.*\p{L}"
_MIN_VOCABULARY_OVERLAP = 0.3
_KEYWORDS_SHOWN = 6
# A theme that comes first in less than this share of its notes is flagged as a closing remark.
_MIN_OPENING_SHARE = 0.1

# A theme is associated with high energy when the share of high readings in the notes attributed to
# it reaches this z-score and this lift, relative to the share among all readings.
_MIN_Z_SCORE = 3.0
_MIN_LIFT = 2.0


def _count_readings_by_note(energy: DataFrame, high_ratio: float) -> DataFrame:
    """Count total and high readings for each distinct note, including null."""
    readings = filter_non_negative(standardize(energy, ENERGY), "energy_kwh")
    medians = compute_group_medians(readings, ["warehouse_name"], "energy_kwh").filter(
        "median > 0"
    )
    ratio_to_median = F.col("energy_kwh") / F.col("median")
    return (
        readings.join(medians, "warehouse_name")
        .groupBy("notes")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(ratio_to_median >= high_ratio).alias("high_readings"),
        )
    )


def _extract_phrases(energy: DataFrame) -> DataFrame:
    """Split each distinct note into phrases, with their content words as ``terms``."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    content_words = F.filter(words("phrase"), lambda word: word.rlike(_CONTENT_WORD))
    return (
        energy.select("notes")
        .dropna()
        .distinct()
        .select(
            F.md5("notes").alias("note_id"),
            F.split("notes", _PHRASE_BREAK).alias("phrases"),
        )
        .select(
            "note_id",
            F.posexplode(F.array_distinct("phrases")).alias("place", "phrase"),
        )
        .select(
            "note_id",
            "place",
            F.trim("phrase").alias("phrase"),
            F.array_except(
                content_words, F.split(F.lit(" ".join(stop_words)), " ")
            ).alias("terms"),
        )
        .filter("size(terms) > 0")
        .withColumn("phrase_id", F.md5(F.array_join("terms", " ")))
    )


def _propagate_labels(edges: DataFrame) -> DataFrame:
    """Assign each phrase a ``label`` by label propagation over (``phrase_id``, ``term``) edges.

    Convergence is guaranteed because each update either increases the agreement between phrases
    and their terms, or keeps it equal with a smaller label.
    """
    labels = materialize(edges.groupBy("phrase_id").agg(F.min("term").alias("label")))
    while True:
        term_labels = mode_per_key(edges.join(labels, "phrase_id"), ["term"], "label")
        new_labels = mode_per_key(
            join_group_aggregates(edges, term_labels, ["term"]), ["phrase_id"], "label"
        )
        compared = new_labels.join(
            labels.withColumnRenamed("label", "before"), "phrase_id"
        )
        materialized, num_changed = write_measured(
            compared, "count_if(label != before)"
        )
        labels = materialized.select("phrase_id", "label")
        if not num_changed:
            return labels


def _merge_related_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge each label with its closest label if their vocabulary overlap meets the threshold."""
    labelled = edges.join(labels, "phrase_id")
    term_labels = mode_per_key(labelled, ["term"], "label").selectExpr(
        "term", "label AS owner"
    )
    vocabulary = labelled.select("label", "term").distinct()
    overlaps = (
        join_group_aggregates(vocabulary, term_labels, ["term"])
        .groupBy("label", "owner")
        .agg(
            F.expr("count(*) AS terms"), F.expr("count_if(owner != label) AS borrowed")
        )
    )
    total_terms = F.sum("terms").alias("terms")
    max_overlaps = max_row_per_key(
        overlaps, ["label"], ["borrowed", "owner"], total_terms
    )
    related = max_overlaps.filter(
        F.col("borrowed") >= F.col("terms") * _MIN_VOCABULARY_OVERLAP
    )
    merged = find_connected_components(related, "label", "owner").toDF(
        "label", "merged"
    )
    return materialize(
        join_on(labels, merged, ["label"]).selectExpr(
            "phrase_id", "nvl(merged, label) AS label"
        )
    )


def _get_top_keywords(mentions: DataFrame) -> DataFrame:
    """Return each label's top terms by reading count as a space-separated string."""
    terms = mentions.select("label", "readings", F.explode("terms").alias("term"))
    counts = terms.groupBy("label", "term").agg(F.sum("readings").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(F.desc("count"), "term")
    )
    top_terms = counts.withColumn("place", rank).filter(
        F.col("place") <= _KEYWORDS_SHOWN
    )
    sorted_terms = F.array_sort(F.collect_list(F.struct("place", "term")))
    return top_terms.groupBy("label").agg(
        F.array_join(sorted_terms["term"], " ").alias("theme")
    )


def _compute_label_stats(mentions: DataFrame) -> DataFrame:
    """Compute each label's share of high readings over all its notes and its attributed notes.

    A note is attributed to whichever of its themes has the highest share. This stops a generic
    closing remark from getting credit for the themes that it co-occurs with.
    """
    count_cols = ["readings", "high_readings"]
    notes = materialize(mentions.select("label", "note_id", *count_cols).distinct())

    def compute_shares(df: DataFrame) -> DataFrame:
        totals = df.groupBy("label").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        return totals.withColumn("high_share", F.expr("high_readings / readings"))

    with_shares = join_group_aggregates(
        notes, compute_shares(notes).drop(*count_cols), ["label"]
    )
    attributed = compute_shares(
        max_row_per_key(with_shares, ["note_id"], ["high_share", "label", *count_cols])
    )
    attributed_stats = attributed.selectExpr(
        "label", "readings AS own_readings", "high_share AS own_share"
    )
    return join_on(compute_shares(notes), attributed_stats, ["label"])


def extract_note_themes(
    energy: DataFrame, high_ratio: float = 1.5, min_readings: int = 3
) -> DataFrame:
    """Return each recurring theme's keywords, typical phrase and association with high energy.

    A reading is high if it is at least ``high_ratio`` times its warehouse's median. ``lift`` is the
    theme's ``high_share`` divided by that of all readings, with or without a note.
    ``is_closing_remark`` flags phrases such as sign-offs, which almost always follow another theme.
    """

    def cluster_phrases() -> DataFrame:
        phrases = materialize(_extract_phrases(energy))
        edges = materialize(
            phrases.select("phrase_id", F.explode("terms").alias("term")).distinct()
        )
        return phrases.join(
            _merge_related_labels(edges, _propagate_labels(edges)), "phrase_id"
        )

    notes, phrases = run_concurrently(
        lambda: materialize(_count_readings_by_note(energy, high_ratio)),
        cluster_phrases,
    )
    note_counts = notes.withColumn("note_id", F.md5("notes")).drop("notes")
    mentions = materialize(phrases.join(note_counts, "note_id"))
    first_phrases = first_per_key(mentions, ["note_id"], ["place", "label", "readings"])
    opening_counts = first_phrases.groupBy("label").agg(
        F.sum("readings").alias("openings")
    )
    phrase_rarity = mentions.groupBy("label", "phrase").agg(
        (-F.sum("readings")).alias("rarity")
    )
    typical_phrases = first_per_key(phrase_rarity, ["label"], ["rarity", "phrase"])
    baseline_share = notes.selectExpr("sum(high_readings) / sum(readings)").scalar()
    recurring = _compute_label_stats(mentions).filter(F.col("readings") >= min_readings)
    themes = recurring.withColumn("usual", baseline_share)

    z_score = "try_divide(own_share - usual, sqrt(usual * (1 - usual) / own_readings))"
    is_associated = f"{z_score} >= {_MIN_Z_SCORE} AND own_share >= {_MIN_LIFT} * usual"
    for lookup in (_get_top_keywords(mentions), typical_phrases, opening_counts):
        themes = join_on(themes, lookup, ["label"])
    return themes.selectExpr(
        "theme",
        "phrase AS typical_phrase",
        "readings",
        "high_readings",
        "high_share",
        "try_divide(high_share, usual) AS lift",
        f"({is_associated}) IS TRUE AS goes_with_high_energy",
        f"nvl(openings, 0) < {_MIN_OPENING_SHARE} * readings AS is_closing_remark",
    )
