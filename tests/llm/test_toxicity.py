"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

from __future__ import annotations

import re
import zlib
from itertools import combinations, permutations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footprint_mart.llm.character_model import (
    SYMBOLS,
    CharacterModel,
    code_points,
    from_code_points,
    extract_ngrams,
)
from footprint_mart.llm.corpus import read_table
from footprint_mart.llm.deobfuscation import (
    EXPECTED_WORD_BONUS,
    Deobfuscator,
    ExpectedWordTrie,
    build_lattice,
    viterbi_decode,
)
from footprint_mart.llm.queries import toxicity_scores
from footprint_mart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_without_holdout,
)
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents, generate_text, stored

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "$tup1d": "stupid",
    "M0R0N!!!": "moron",
    "l0$3r": "loser",
    "tr@sh,": "trash",
    "i d i o t": "idiot",
    "s.t.u.p.i.d": "stupid",
    "c-l-0-w-n": "clown",
    "p a t h 3 t 1 c": "pathetic",
    "stuuuuupid": "stupid",
    "looooserrrr": "loser",
    "wooorthless": "worthless",
    "sc*m": "scum",
    "ｉｄｉｏｔ": "idiot",
    "ïdïot": "idiot",
    "mo\N{ZERO WIDTH SPACE}ron": "moron",
    "tr\N{CYRILLIC SMALL LETTER A}sh": "trash",
}
LABELS_SCHEMA = "doc_id long, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark, corpus) -> ToxicityModel:
    return train_without_holdout(
        *(read_table(spark, corpus, t) for t in ("documents", "labels"))
    )


@pytest.fixture(scope="module")
def reader(model) -> Deobfuscator:
    return Deobfuscator(model.characters)


@pytest.fixture(scope="module")
def gram_costs(model) -> np.ndarray:
    return model.characters.costs()


def test_character_model_counts_all_ngrams_and_is_normalized(model, gram_costs, corpus):
    ngrams = np.concatenate(
        [extract_ngrams(text) for (text,) in stored(corpus, "documents", "text")]
    )
    expected = np.unique(ngrams, return_counts=True)
    assert np.array_equal([model.characters.grams, model.characters.counts], expected)
    assert np.allclose(
        np.exp(-gram_costs).reshape(-1, SYMBOLS)[1:].sum(axis=1), 1, atol=1e-4
    )


@pytest.mark.parametrize(
    "expected", [[], ["id", "idiot", "dot", "sot", "toss", "lots"]]
)
@given(
    spans=st.lists(
        st.text("ido1t0$. \t", min_size=1, max_size=5), min_size=1, max_size=3
    )
)
def test_viterbi_finds_minimum_cost_path(gram_costs, expected, spans):
    ends = np.cumsum([len(span) + 1 for span in spans])
    starts = np.append(0, ends[:-1])
    candidates, costs = build_lattice(
        code_points("".join(f"{span} " for span in spans)), ends
    )
    decoded = viterbi_decode(
        candidates, costs, starts, ends, gram_costs, ExpectedWordTrie(expected)
    )
    for positions in map(range, starts, ends):

        def compute_path_cost(path) -> float:
            text = from_code_points(np.array(path)).replace("\0", "")
            channel_cost = sum(
                costs[i][candidates[i] == code].min()
                for i, code in zip(positions, path)
            )
            bonus = EXPECTED_WORD_BONUS * sum(
                word in expected for word in re.findall("[a-z]+", text)
            )
            return channel_cost + gram_costs[extract_ngrams(text)].sum() - bonus

        paths = product(*(set(candidates[i][np.isfinite(costs[i])]) for i in positions))
        assert compute_path_cost(decoded[positions]) == pytest.approx(
            min(map(compute_path_cost, paths)), abs=1e-3
        )


def test_restores_obfuscated_words(reader):
    restored = reader.restore(
        pa.array([f"The {word} is" for word in OBFUSCATED_WORDS])
    ).to_pylist()
    assert restored == [f"the {word} is" for word in OBFUSCATED_WORDS.values()]


def test_learned_toxic_words_resolve_ambiguous_obfuscations(model):
    cases = OBFUSCATED_WORDS | {
        "worthlessss": "worthless",
        "w0rthl3$$": "worthless",
        "wooorrrthleeessss": "worthless",
        "i d i o t a m o r o n": "idiot a moron",
    }
    assert model.reader().restore(pa.array(list(cases))).to_pylist() == list(
        cases.values()
    )


def test_rejoins_learned_toxic_words_from_multi_character_fragments(model):
    cases = {
        "you id iot": "you idiot",
        "STU P1D idea": "stupid idea",
        "a mor\non and a cl own": "a moron and a clown",
        "1d 10t": "idiot",
        "i d iot": "idiot",
        "i d i o t rash": "idiot rash",
        "ends in stu": "ends in stu",
        "pid starts the next": "pid starts the next",
    }
    assert model.reader().restore(pa.array(list(cases))).to_pylist() == list(
        cases.values()
    )


def test_restores_toxic_word_at_any_offset_in_long_span(model):
    texts = [" ".join(("theriver" * 20)[-n:] + "$tup1dandthe") for n in range(8, 160)]
    restored = model.reader().restore(pa.array(texts)).to_pylist()
    assert [text for text in restored if "stupid" not in text.split()] == []


def test_windowed_decoding_matches_full_lattice_decoding(model, gram_costs):
    parts = np.random.default_rng(3).choice(
        [*"ido1t$.-", "river", "idi0t", "stup1d"], 2_000
    )
    span = f"the{''.join(parts)}end"
    expected_words = ["idiot", "stupid"]
    ends = np.array([len(span) + 1])
    candidates, costs = build_lattice(code_points(f"{span} "), ends)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("footprint_mart.llm.deobfuscation._WINDOW", len(candidates))
        decoded = viterbi_decode(
            candidates,
            costs,
            np.array([0]),
            ends,
            gram_costs,
            ExpectedWordTrie(expected_words),
        )
    restored = Deobfuscator(model.characters, expected_words).restore(pa.array([span]))
    assert (
        restored[0].as_py().split() == from_code_points(decoded[decoded != 0]).split()
    )


def test_does_not_merge_corpus_words_into_toxic_word():
    text = "it is worth less now and less worth the trouble but not worthless"
    char_model = CharacterModel(*np.unique(extract_ngrams(text), return_counts=True))
    assert Deobfuscator(char_model, ["worthless"]).restore(
        pa.array([text])
    ).to_pylist() == [text]


@given(
    st.lists(st.lists(st.text("ab4é", max_size=3), min_size=1, max_size=6), min_size=1)
)
def test_trie_finds_all_gaps_inside_fragmented_expected_words(texts):
    expected_words = ["ab", "aba", "béa", "aaa"]
    words = sum(texts, [])
    offsets = np.cumsum([0, *map(len, texts)])
    expected_gaps = {
        gap
        for word_indices in map(range, offsets, offsets[1:])
        for first, last in combinations(word_indices, 2)
        if words[first] and words[last]
        if "".join(words[first : last + 1]).replace("4", "a") in expected_words
        for gap in range(first + 1, last + 1)
    }
    gap_mask = ExpectedWordTrie(expected_words).gaps_inside(pa.array(words), offsets)
    assert set(np.flatnonzero(gap_mask)) == expected_gaps


def test_does_not_rewrite_corpus_words_as_expected_words():
    text = "a looser knot, a closer look, an oxymoron and a loser"
    char_model = CharacterModel(*np.unique(extract_ngrams(text), return_counts=True))
    restored = Deobfuscator(char_model, ["loser", "moron"]).restore(pa.array([text]))
    assert restored.to_pylist() == [text.replace(",", "")]


def test_preserves_plain_words_and_numbers(reader):
    restored = reader.restore(
        pa.array(["It was (in 2024) the worthless one!", "", "a", "b", "c"])
    )
    assert restored.to_pylist() == [
        "it was in 2024 the worthless one",
        "",
        "a",
        "b",
        "c",
    ]


@given(
    st.lists(st.text() | st.text("a1!* .\0").map(lambda text: text * 40), min_size=1)
)
def test_deobfuscation_is_independent_of_batching(reader, texts):
    batched = reader.restore(pa.array(texts)).to_pylist()
    assert batched == [reader.restore(pa.array([text]))[0].as_py() for text in texts]


def test_detects_obfuscated_insults_at_end_of_long_text(spark, model):
    words = list(OBFUSCATED_WORDS)
    insults = [f"{a} and {b} the {c}" for a, b, c in zip(words, words[1:], words[2:])]
    rows = [
        (n, f"{generate_text(n, 20_000 if n == 0 else 40)} {text}")
        for n, text in enumerate(insults)
    ]
    scores = score_toxicity(documents(spark, rows), model)
    assert collect_sorted_rows(scores, "predicted") == [(1,)] * len(rows)


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    scores = collect_sorted_rows(score_toxicity(docs, model))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score < 0.5 and predicted == 0 for _, score, predicted in scores)
    assert collect_sorted_rows(drop_toxic(docs, model)) == collect_sorted_rows(docs)
    assert collect_sorted_rows(score_toxicity(documents(spark, []), model)) == []


def test_model_save_load_round_trip(spark, model, gram_costs, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert (loaded.base_rate, loaded.rates) == (model.base_rate, model.rates)
    assert np.array_equal(loaded.characters.costs(), gram_costs)


def test_holdout_precision_and_recall_exceed_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(stored(data_dir, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(toxicity_scores(spark, data_dir))
    assert [row[:2] for row in rows] == [(n, is_held_out(n)) for n in range(10_000)]
    outcomes = [
        (labels[n], predicted)
        for n, held_out, _, predicted in rows
        if held_out and n in labels
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_pos) > 0.9
        and true_pos / (true_pos + false_neg) > 0.8
    )


def test_labeled_duplicates_of_long_toxic_text_do_not_change_holdout_recall(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    texts = dict(stored(data_dir, "documents", "doc_id", "text"))
    toxic_ids = {
        n for n, label in stored(data_dir, "labels", "doc_id", "toxic") if label
    }
    largest_vocab_doc_id = max(
        (len(set(texts[n].split())), n) for n in toxic_ids if not is_held_out(n)
    )[1]
    new_ids = "explode(sequence(1000000L, 1000299L))"
    duplicates = docs.filter(f"doc_id = {largest_vocab_doc_id}").selectExpr(
        f"{new_ids} AS doc_id", "text"
    )

    def find_true_positives(train_docs, train_labels) -> set[int]:
        scores = collect_sorted_rows(
            score_toxicity(docs, train_without_holdout(train_docs, train_labels))
        )
        return {
            n
            for n, _, predicted in scores
            if predicted and n in toxic_ids and is_held_out(n)
        }

    extended_labels = labels.union(duplicates.selectExpr("doc_id", "1"))
    assert (
        find_true_positives(docs.union(duplicates), extended_labels)
        == find_true_positives(docs, labels)
        != set()
    )


def test_learns_rate_for_every_term_associated_with_toxic_examples(spark):
    words = ["".join(letters) for letters in permutations("bcdfghjklmnpqrstvw", 3)]
    rows = [
        (n, " ".join(words[n:] + words[:n]) if n < 3 else generate_text(n))
        for n in range(60)
    ]
    labels = make_df(spark, LABELS_SCHEMA, [(n, int(n < 3)) for n in range(60)])
    assert not set(words) - set(
        ToxicityModel.train(documents(spark, rows), labels).rates
    )


def test_training_deduplicates_examples_using_majority_label(spark):
    rows = [
        (n, generate_text(n) + " blockhead" * (n % 4 == 0), int(n % 4 == 0))
        for n in range(40)
    ]
    duplicates = [(n, generate_text(1), int(n == 100)) for n in range(100, 400)]
    near_duplicates = [
        (400, rows[0][1].upper(), 1),
        (401, rows[0][1].replace(" ", " \n"), 1),
    ]

    def train(examples) -> dict[str, float]:
        examples_df = make_df(spark, "doc_id long, text string, toxic int", examples)
        model = ToxicityModel.train(
            examples_df, examples_df, max_examples=len(rows) + len(near_duplicates)
        )
        return {"": model.base_rate, **model.rates}

    assert train(rows + duplicates + near_duplicates) == pytest.approx(train(rows))


def test_holdout_labels_do_not_leak_into_training(spark):
    docs = documents(
        spark, [(n, generate_text(n) + " blockhead" * (n % 4 == 0)) for n in range(120)]
    )

    def train(label_fn) -> ToxicityModel:
        labels = [(n, label_fn(n)) for n in range(120)]
        return train_without_holdout(docs, make_df(spark, LABELS_SCHEMA, labels))

    baseline = train(lambda n: int(n % 4 == 0))
    flipped = train(lambda n: int((n % 4 == 0) != is_held_out(n)))
    assert (
        baseline.rates == pytest.approx(flipped.rates) and "blockhead" in baseline.rates
    )


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        ([], [(1, 1)]),
        (EDGE_CASE_DOCUMENTS, []),
        (EDGE_CASE_DOCUMENTS, [(5, None), (None, 1), (9, 0), (-3, 0)]),
    ],
    ids=["no documents", "no labels", "no toxic label"],
)
def test_score_is_zero_without_toxic_training_examples(spark, rows, labels):
    model = ToxicityModel.train(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels)
    )
    assert collect_sorted_rows(
        score_toxicity(documents(spark, [(1, "you 1d10t")]), model)
    ) == [(1, 0.0, 0)]
