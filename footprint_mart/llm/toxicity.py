"""Deobfuscate documents and score them for toxicity.

The deobfuscated text is scored by a noisy-OR model: each distinct word has, through its terms, an
independent probability of making the document toxic. Unlike an average, the score of one insult is
not diluted in a long document. A word's terms are the word itself and its stems. The lexicon is
learned from labels, so it works for any language with labelled data; no word list is built in.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footprint_mart.llm.batches import (
    Columns,
    expand_run_lengths,
    map_batches,
    nest,
    prepare_workers,
    unnest,
)
from footprint_mart.llm.character_model import CharacterModel
from footprint_mart.llm.corpus import doc_id, select_texts, sanitize_text
from footprint_mart.llm.deobfuscation import Deobfuscator
from footprint_mart.llm.word_cache import WordCache
from footprint_mart.llm.worker_state import get_or_create_cached
from footprint_mart.runtime import scratch_scope, write_measured
from footprint_mart.sources import files

THRESHOLD = 0.5
FOLDS = 5

# A stem is a word with up to this many trailing characters removed, and is marked with a "*".
_MAX_SUFFIX_LENGTH = 4
_MIN_STEM_LENGTH = 4
# Minimum count and share of a candidate term's occurrences that are in toxic examples.
_MIN_SUPPORT = 3
_MIN_TOXIC_SHARE = 0.4
# Smoothing pseudo-count: every term is fitted as if it also occurred in this many clean examples.
_CLEAN_PRIOR = 2.5
_EM_ITERATIONS = 400
# A word with this toxic share across this many distinct contexts is toxic by itself, even if it
# always co-occurs with other toxic words. Its probability is floored at its smoothed share.
_HIGH_CONFIDENCE_SHARE = 0.9
_HIGH_CONFIDENCE_CONTEXTS = 8
_HIGH_CONFIDENCE_PRIOR = 12
# The deobfuscator is biased towards terms with at least this rate.
_EXPECTED_RATE = 0.4


def is_held_out() -> Column:
    """Return a predicate for the fifth of doc ids whose labels are held out for evaluation."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def _terms(words: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Expand words into terms, returning parallel arrays of source word indices and terms."""
    lengths = pc.utf8_length(words).to_numpy()
    word_indices = [np.flatnonzero(lengths)]
    terms = [words.take(word_indices[0])]
    for suffix_length in range(_MAX_SUFFIX_LENGTH + 1):
        word_indices.append(np.flatnonzero(lengths - suffix_length >= _MIN_STEM_LENGTH))
        stems = pc.utf8_slice_codeunits(
            words.take(word_indices[-1]), 0, -suffix_length or None
        )
        terms.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(word_indices), pa.concat_arrays(terms)


class _TermCounter:
    """Counts the distinct words that match each lexicon term in each deobfuscated text."""

    def __init__(self, terms: list[str]):
        self._terms = pa.array(terms, pa.string())
        self._has_term = WordCache(self._have_terms, max_bytes=8 * 2**20)

    def count(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nonzero counts as (text index, term index, count) arrays, sorted by text."""
        words, offsets = unnest(pc.ascii_split_whitespace(texts))
        positions = (
            pc.indices_nonzero(self._has_term(words)).to_numpy().astype(np.int64)
        )
        text_indices = np.searchsorted(offsets, positions, side="right") - 1
        matches = pa.table({"text": text_indices, "word": words.take(positions)})
        distinct = matches.group_by(["text", "word"], use_threads=False).aggregate([])
        word_indices, term_indices = self._listed(distinct["word"].combine_chunks())
        packed_keys = distinct["text"].to_numpy()[word_indices] << 32 | term_indices
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return packed_keys >> 32, packed_keys & (2**32 - 1), counts

    def _listed(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        word_indices, terms = _terms(words)
        term_indices = pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
        return word_indices[term_indices >= 0], term_indices[term_indices >= 0]

    def _have_terms(self, words: pa.StringArray) -> pa.BooleanArray:
        return pa.array(np.bincount(self._listed(words)[0], minlength=len(words)) > 0)


def deobfuscate_text(spark: SparkSession, char_model: CharacterModel) -> Column:
    """Return the most likely deobfuscation of the ``text`` column, treating null as empty."""
    prepare_workers(spark)
    model_bc = spark.sparkContext.broadcast(char_model)
    key = uuid.uuid4()

    @F.arrow_udf("string")
    def deobfuscate(texts: pa.Array) -> pa.Array:
        return get_or_create_cached(key, lambda: Deobfuscator(model_bc.value)).restore(
            texts
        )

    return deobfuscate(sanitize_text())


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, deobfuscated: Column, max_examples: int
) -> DataFrame:
    """Return deduplicated training examples with ``deobfuscated`` ``text`` and a ``toxic`` label.

    Samples up to ``max_examples`` texts by lowest doc id hash. Exact duplicates are merged before
    sampling so that they count once; texts that only match after deobfuscation are merged later.
    """
    doc_votes = labels.filter("toxic IS NOT NULL").groupBy(doc_id())
    doc_votes = doc_votes.agg(F.expr("if(max(CAST(toxic AS BOOLEAN)), 1, -1) AS votes"))
    digest = F.sha2("text", 256)
    votes = F.sum("votes").alias("votes")
    matched = doc_votes.join(
        select_texts(docs).select("doc_id", digest.alias("digest")), "doc_id"
    )
    deduplicated = matched.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), votes)
    sampled = deduplicated.orderBy(F.xxhash64("doc_id"), "digest").limit(max_examples)
    labelled = (
        select_texts(docs)
        .join(F.broadcast(sampled), "doc_id")
        .filter(digest == F.col("digest"))
    )
    merged = (
        labelled.select(deobfuscated.alias("text"), "votes").groupBy("text").agg(votes)
    )
    return merged.selectExpr("text", "votes >= 0 AS toxic")


def _find_candidate_terms(examples: DataFrame) -> pa.Table:
    """Return terms associated with toxicity, with toxic (``hits``) and total (``uses``) counts."""

    def explode_terms(batch: pa.RecordBatch) -> Columns:
        word_indices, terms = _terms(batch["word"])
        return [
            terms,
            batch["hits"].take(word_indices),
            batch["uses"].take(word_indices),
        ]

    words = examples.selectExpr(
        "toxic", "explode(array_distinct(split(text, ' '))) AS word"
    )
    counts = words.groupBy("word").agg(
        F.count_if("toxic").alias("hits"), F.count("*").alias("uses")
    )
    terms = map_batches(
        counts, explode_terms, "term string, hits long, uses long"
    ).groupBy("term")
    totals = terms.agg(F.sum("hits").alias("hits"), F.sum("uses").alias("uses"))
    candidates = totals.filter(
        f"hits >= {_MIN_SUPPORT} AND hits >= {_MIN_TOXIC_SHARE} * uses"
    )
    return candidates.toArrow().sort_by("term")


def _count_terms(examples: DataFrame, terms: list[str]) -> pa.Table:
    """Return the indices of the matching ``terms`` and their ``counts`` for each example."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        example_idx, term_idx, counts = _TermCounter(terms).count(batch["text"])
        offsets = np.searchsorted(example_idx, np.arange(len(batch) + 1))
        return [
            nest(term_idx.astype(np.int32), offsets),
            nest(counts.astype(np.int32), offsets),
        ]

    return map_batches(
        examples, count_batch, "terms array<int>, counts array<int>"
    ).toArrow()


def _compute_min_rates(toxic: DataFrame, candidates: pa.Table) -> np.ndarray:
    """Return the lower bound on each term's rate, which is 0 except for high-confidence words.

    Counts distinct contexts rather than examples, so duplicate toxic texts add no confidence.
    """
    context_sql = "transform(words, (word, i) -> struct(word, get(words, i - 1), get(words, i + 1)))"
    trigrams = toxic.selectExpr("split(text, ' ') AS words").select(
        F.inline(F.expr(context_sql))
    )
    terms = toxic.sparkSession.createDataFrame(candidates.select(["term"])).toDF("word")
    context_counts = (
        trigrams.join(F.broadcast(terms), "word").distinct().groupBy("word").count()
    )
    by_word = dict(context_counts.collect())
    hits = candidates["hits"].to_numpy()
    totals = candidates["uses"].to_numpy()
    contexts = np.minimum(
        [by_word.get(term, 0) for term in candidates["term"].to_pylist()], hits
    )
    has_diverse_contexts = contexts >= np.maximum(_HIGH_CONFIDENCE_CONTEXTS, hits / 2)
    is_high_confidence = has_diverse_contexts & (
        hits >= _HIGH_CONFIDENCE_SHARE * totals
    )
    return -np.log1p(-contexts * is_high_confidence / (totals + _HIGH_CONFIDENCE_PRIOR))


def _fit_rates(
    toxic: pa.Table, totals: np.ndarray, num_examples: int, min_rates: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the base rate and per-term rates by expectation maximisation.

    Each occurrence of a term generates toxic events at its rate, and a document is toxic if it has
    any. Clean examples therefore contribute only through the total counts, and the rates of terms
    that merely co-occur with toxic ones shrink towards 0.
    """
    terms, offsets = unnest(toxic["terms"].combine_chunks())
    term_idx = terms.to_numpy()
    example_idx = expand_run_lengths(np.diff(offsets))[0]
    counts = toxic["counts"].combine_chunks().flatten().to_numpy()
    base, rates = 0.05, np.full(len(totals), 0.5)
    for _ in range(_EM_ITERATIONS):
        probs = -np.expm1(
            -base - np.bincount(example_idx, counts * rates[term_idx], len(toxic))
        )
        rates *= np.bincount(term_idx, counts / probs[example_idx], len(totals)) / (
            totals + _CLEAN_PRIOR
        )
        rates = np.maximum(rates, min_rates)
        base *= np.sum(1 / probs) / (num_examples + _CLEAN_PRIOR)
    return float(base), rates


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as ``1 - exp(-rate)``, where ``rate`` is the base rate plus its term rates."""

    characters: CharacterModel
    base_rate: float
    rates: dict[str, float]

    @classmethod
    def train(
        cls, docs: DataFrame, labels: DataFrame, *, max_examples: int = 50_000
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` and the lexicon on the labelled ones.

        ``labels`` has ``doc_id`` and ``toxic`` columns. At most ``max_examples`` distinct labelled
        texts are used. Null labels are ignored, and an id with conflicting labels counts as toxic.
        Texts that match after deobfuscation form one example, which is toxic if at least half of
        their ids are. If there are no toxic examples, every score is 0.
        """
        spark = docs.sparkSession
        char_model = CharacterModel.count(docs)
        with scratch_scope(spark):
            labelled = _build_training_examples(
                docs, labels, deobfuscate_text(spark, char_model), max_examples
            )
            examples, num_examples = write_measured(labelled, "count(*)")
            candidates = _find_candidate_terms(examples)
            terms = candidates["term"].to_pylist()
            toxic = examples.filter("toxic")
            counts = _count_terms(toxic, terms)
            min_rates = _compute_min_rates(toxic, candidates)
        base, rates = _fit_rates(
            counts, candidates["uses"].to_numpy(), num_examples, min_rates
        )
        return cls(
            char_model,
            base,
            {t: r for t, r in zip(terms, rates.round(4).tolist()) if r},
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file so that later batches are scored consistently."""
        counts = {
            name: values.tolist() for name, values in vars(self.characters).items()
        }
        files.create_text(spark, path, json.dumps({**vars(self), "characters": counts}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        stored = json.loads(files.read_text(spark, path))
        counts = {
            name: np.array(values, np.int64)
            for name, values in stored["characters"].items()
        }
        return cls(CharacterModel(**counts), stored["base_rate"], stored["rates"])

    def reader(self) -> Deobfuscator:
        """Build a deobfuscator biased towards toxic terms, since those tend to be obfuscated."""
        toxic_terms = [
            term for term, rate in self.rates.items() if rate >= _EXPECTED_RATE
        ]
        return Deobfuscator(self.characters, toxic_terms)

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the ``text`` column is toxic; no other column is used."""
        prepare_workers(spark)
        model_bc = spark.sparkContext.broadcast(self)
        key = uuid.uuid4()

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            model = model_bc.value
            deobfuscator, counter = get_or_create_cached(
                key, lambda: (model.reader(), _TermCounter(list(model.rates)))
            )
            text_idx, term_idx, counts = counter.count(deobfuscator.restore(texts))
            rates = np.bincount(
                text_idx,
                counts * np.array([*model.rates.values()])[term_idx],
                len(texts),
            )
            return pa.array(-np.expm1(-model.base_rate - rates))

        return predict_proba(sanitize_text())


def train_without_holdout(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a model, excluding the labels of held-out documents."""
    return ToxicityModel.train(docs, labels.filter(~is_held_out()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least 0.5) per row.

    Texts are scored in full and without a shuffle. Null or empty texts get the base rate's score.
    Null and duplicate ids are preserved, and empty input gives empty output.
    """
    scored = docs.select(doc_id(), model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` predicts to be toxic, keeping all columns."""
    return docs.filter(model.score(docs.sparkSession) < THRESHOLD)
