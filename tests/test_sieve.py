"""Tests that broadcast data is bounded in size and that Bloom filtering loses no rows."""

from __future__ import annotations

import pytest

from footprint_mart.operators import sieve
from footprint_mart.quality import names
from tests.building import spy_on, make_df
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(("words", "most_kept"), [(4, 5_000), (2**19, 510)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(sieve, "_WORD", f"pmod(_hash, {words}) AS _word")
    bloom_filter = sieve.BloomFilter.of(
        spark.range(500).selectExpr("int(nullif(id, 0)) AS key"), ["key"]
    )
    df = spark.range(5_000).selectExpr("id", "nullif(id, 0) AS key")
    candidates, excluded = (
        collect_sorted_rows(split_df, "id") for split_df in bloom_filter.split(df)
    )
    assert (
        sorted(candidates)[:500] == [(n,) for n in range(500)]
        and len(candidates) <= most_kept
    )
    assert sorted(candidates + excluded) == [(n,) for n in range(5_000)]
    assert bloom_filter.words.count() <= words


def test_fuzzy_name_matching_does_not_broadcast_edit_keys(spark, monkeypatch, capsys):
    spy_on(monkeypatch, names, "materialize", lambda df: df.explain())
    unmatched_df = make_df(spark, "name string", [("Ketle",), ("lamp",)])
    known_df = make_df(spark, "known string", [("Kettle",), ("Lamp",), ("Lamb",)])
    assert collect_sorted_rows(names.match_similar_names(unmatched_df, known_df)) == [
        ("Ketle", "Kettle"),
        ("lamp", "Lamp"),
    ]
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
