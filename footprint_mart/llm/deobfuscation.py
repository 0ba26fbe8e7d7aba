"""Restore words obfuscated by leetspeak (``1d10t``), spacing (``i.d i-o t``) or repetition.

Text is modelled as the output of a noisy channel. Each character has several candidates, each with
a cost: itself, a lookalike letter, a word boundary, or deletion. The Viterbi algorithm finds the
path through this lattice that minimizes the sum of channel cost and character-model cost.

Model context resets at word boundaries, so whitespace-delimited spans are decoded independently,
and each distinct span only once. Three or more consecutive single characters form one span.

Three letters of context cannot tell whether a trailing ``ssss`` or ``$$`` means one ``s`` or two,
so the decoder also accepts expected words, which it matches letter by letter in a trie. Longer
fragments that together resemble an expected word (``stu p1d``) also form one span. Joining them
has a high cost, so they stay separate when they are likely words on their own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footprint_mart.llm.batches import (
    expand_run_lengths,
    from_binary,
    nest,
    lengths_to_offsets,
    unnest,
)
from footprint_mart.llm.character_model import (
    ALPHABET,
    BOUNDARY,
    ORDER,
    SYMBOLS,
    CharacterModel,
    code_points,
    from_code_points,
    symbol_table,
)
from footprint_mart.llm.word_cache import WordCache

# Maps digits, symbols, and Greek and Cyrillic homoglyphs to the Latin letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "#": "h",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "<": "c",
    "@": "a",
    "|": "il",
    "€": "e",
    "α": "a",
    "ι": "i",
    "ν": "v",
    "ο": "o",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}

# Channel costs, in nats. Spaces occur only between single characters, where they rarely end a word.
_LOOKALIKE_COST = 2.0
_DIGIT_IN_WORD_COST = 5.0
_SYMBOL_AS_BOUNDARY_COST = 1.0
_SYMBOL_AS_FILLER_COST = 2.0
_SPACE_AS_BOUNDARY_COST = 3.0
_SPACE_AS_FILLER_COST = 0.05
_ELONGATION_COST = 0.2
# Cost reduction for matching an expected word. Double letters are normal spelling, so deleting
# one of the two cancels the bonus: "looser" is not biased towards "loser".
EXPECTED_WORD_BONUS = 8.0
_DOUBLED_LETTER_COST = 6.0 + EXPECTED_WORD_BONUS
# Placeholder for whitespace between longer fragments, which is almost always a word boundary.
_GAP = "\t"
_GAP_AS_FILLER_COST = 6.0 + EXPECTED_WORD_BONUS

# Prune paths whose cost exceeds the best in their span by more than this.
_BEAM_THRESHOLD = 25.0
# Backtrack and compact the paths after this many characters, then resume decoding.
_WINDOW = 128
_CHARS_PER_BATCH = 2**16
_SENTENCE_PUNCTUATION = ".,;:?\"'"
_NUM_STATES = SYMBOLS ** (ORDER - 1)
_EMPTY_CODE = 0
_OFF_TRIE, _ROOT = 0, 1


def _build_trie(
    words: list[bytes], alphabet_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a trie's transition table, indexed by node and symbol, and its terminal-node mask."""
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    nodes = {
        prefix: node for node, prefix in enumerate([b"", *sorted(prefixes)], _ROOT)
    }
    transitions = np.full((_ROOT + len(nodes), alphabet_size), _OFF_TRIE, np.int32)
    for prefix in prefixes:
        transitions[nodes[prefix[:-1]], prefix[-1]] = nodes[prefix]
    return transitions, np.isin(
        np.arange(len(transitions)), [nodes[word] for word in words]
    )


def _normalize_lookalikes(text: bytes) -> bytes:
    """Map ASCII lookalikes in UTF-8 text to letters, and ``l`` to ``i`` (they share lookalikes)."""
    mapping = {char: subs[0] for char, subs in LOOKALIKES.items() if char.isascii()} | {
        "l": "i"
    }
    lookalikes = "".join(mapping).encode()
    letters = "".join(mapping.values()).encode()
    return text.translate(bytes.maketrans(lookalikes, letters))


class ExpectedWordTrie:
    """A trie over the character model's symbols; words with out-of-alphabet letters are skipped."""

    def __init__(self, words: Iterable[str] = ()):
        valid_words = [word for word in words if word and not word.strip(ALPHABET)]
        encoded_words = [
            symbol_table()[code_points(word)].tobytes() for word in valid_words
        ]
        self.after, is_terminal = _build_trie(encoded_words, SYMBOLS)
        self.after[:, BOUNDARY] = _ROOT
        self.gains = EXPECTED_WORD_BONUS * is_terminal
        # Whether each n-gram context occurs inside an expected word.
        self.has_history = np.zeros([SYMBOLS] * (ORDER - 1), bool)
        for word in encoded_words:
            for context in zip(*(word[n:] for n in range(ORDER - 1))):
                self.has_history[context] = True
        self._outlines = _build_trie(
            [_normalize_lookalikes(word.encode()) for word in valid_words], 256
        )

    def gaps_inside(
        self, words: pa.StringArray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return whether the gap before each word falls inside a match for an expected word.

        Matching normalizes lookalikes and never crosses a text boundary.
        """
        (transitions, is_terminal), (letters, bounds) = self._outlines, from_binary(
            words, np.uint8
        )
        letters = np.frombuffer(
            _normalize_lookalikes(letters.tobytes()) + b" ", np.uint8
        )
        node = transitions[_ROOT][letters[bounds[:-1]]]
        candidates = np.flatnonzero((node != _OFF_TRIE) & (bounds[:-1] < bounds[1:]))
        node = node[candidates]
        length = 1
        in_match = np.zeros(len(words), bool)
        while len(candidates):
            node = transitions[node, letters[bounds[candidates] + length]]
            length = length + 1
            candidates = candidates[node != _OFF_TRIE]
            node = node[node != _OFF_TRIE]
            start = candidates[is_terminal[node]]
            stop = np.searchsorted(bounds, bounds[start] + length)
            text_end = text_offsets[np.searchsorted(text_offsets, start, side="right")]
            is_valid = (bounds[stop] == bounds[start] + length) & (stop <= text_end)
            match, gap = expand_run_lengths((stop - start - 1) * is_valid)
            in_match[start[match] + gap + 1] = True
        return in_match


@cache
def _get_char_candidates(character: str) -> list[tuple[int, float]]:
    """Return a character's candidate code points and their costs, with the default first."""
    base = unicodedata.normalize("NFD", character)[0]
    has_rare_accent = character not in ALPHABET and base in ALPHABET
    letters = base if has_rare_accent else LOOKALIKES.get(character, "")
    if symbol_table()[ord(character)] != BOUNDARY:
        candidates = [(ord(character), 0.0)]
    elif character.isdigit():
        candidates = [(ord(character), _DIGIT_IN_WORD_COST)]
    elif character == " ":
        candidates = [
            (ord(" "), _SPACE_AS_BOUNDARY_COST),
            (_EMPTY_CODE, _SPACE_AS_FILLER_COST),
        ]
    elif character == _GAP:
        candidates = [(ord(" "), 0.0), (_EMPTY_CODE, _GAP_AS_FILLER_COST)]
    else:
        candidates = [
            (ord(" "), _SYMBOL_AS_BOUNDARY_COST),
            (_EMPTY_CODE, _SYMBOL_AS_FILLER_COST),
        ]
    return candidates + [(ord(letter), _LOOKALIKE_COST) for letter in letters]


def build_lattice(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate and cost matrices with a row per character; unused cells have infinite cost.

    ``ends`` holds exclusive span ends. Each span ends in a space that must decode as a boundary.
    """
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    options = [_get_char_candidates(chr(code)) for code in unique_codes]
    candidates = np.full(
        (len(options), max(map(len, options)) + 1), _EMPTY_CODE, np.int32
    )
    costs = np.full(candidates.shape, np.inf, np.float32)
    for row, char_options in enumerate(options):
        candidates[row, : len(char_options)], costs[row, : len(char_options)] = zip(
            *char_options
        )
    candidates = candidates[inverse]
    costs = costs[inverse]

    is_repeat = np.concatenate([[False, False], codes[1:] == codes[:-1], [False]])
    deletion_cost = np.where(
        is_repeat[:-2] | is_repeat[2:], _ELONGATION_COST, _DOUBLED_LETTER_COST
    )
    costs[:, -1] = np.where(is_repeat[1:-1], deletion_cost, np.inf)
    costs[ends - 1, 1:] = np.inf
    return candidates, costs


def _backtrack(
    backpointers: list[tuple[np.ndarray, ...]], best_arcs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Backtrack through one window, writing the arcs of paths that finish in it to ``best_arcs``.

    Returns the finished paths' indices at window entry. Then, for each path at the end of the
    window, returns its entry index, its last position, and its arcs in reverse order.
    """
    last_pos = backpointers[-1][1]
    best_paths = np.zeros(0, np.int64)
    survivors = np.arange(len(last_pos))
    arcs = []
    for parent, pos, arc, finished in reversed(backpointers):
        best_paths = np.concatenate([best_paths, finished])
        best_arcs[pos[best_paths]] = arc[best_paths]
        arcs.append(arc[survivors])
        best_paths = parent[best_paths]
        survivors = parent[survivors]
    return best_paths, survivors, last_pos, np.array(arcs, np.uint8)


def viterbi_decode(
    candidates: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    model: np.ndarray,
    trie: ExpectedWordTrie,
) -> np.ndarray:
    """Return each character's candidate on its span's best path, or the default outside any span.

    All spans advance in lockstep, one character at a time. A path's state is its n-gram context
    and its trie node. Only the lowest-cost path per span and state survives. The best survivor
    is selected only at the end of the span, regardless of its length.
    """
    span = np.arange(len(starts))
    node = np.full(len(starts), _ROOT)
    state = np.zeros(len(starts), np.int64)
    path_cost = np.zeros(len(starts))
    backpointers = []
    best_arcs = np.zeros(len(candidates), np.uint8)
    windows = []
    n_steps = (ends - starts).max(initial=0)
    for step in range(n_steps):
        active = np.flatnonzero(starts[span] + step < ends[span])
        path, arc = np.nonzero(np.isfinite(costs[starts[span[active]] + step]))
        parent = active[path]
        span = span[parent]
        prev_state = state[parent]
        node = node[parent]
        pos = starts[span] + step
        code = candidates[pos, arc]
        is_last = pos + 1 == ends[span]
        symbol = symbol_table()[code]
        ngram = prev_state * SYMBOLS + symbol
        lm_cost = model[ngram] - trie.gains[node] * (symbol == BOUNDARY)
        path_cost = (
            path_cost[parent]
            + costs[pos, arc]
            + np.where(code == _EMPTY_CODE, 0, lm_cost)
        )
        state = np.where(
            code == _EMPTY_CODE, prev_state, ngram % _NUM_STATES * (symbol != BOUNDARY)
        )
        node = np.where(code == _EMPTY_CODE, node, trie.after[node, symbol])

        min_cost = np.full(len(starts), np.inf)
        np.minimum.at(min_cost, span, path_cost)
        state_key = (span * _NUM_STATES + state * ~is_last) * len(
            trie.gains
        ) + node * ~is_last
        order = np.lexsort((path_cost, state_key))
        beam = order[np.diff(state_key[order], prepend=-1) != 0]
        beam = beam[path_cost[beam] <= min_cost[span[beam]] + _BEAM_THRESHOLD]
        span = span[beam]
        state = state[beam]
        node = node[beam]
        path_cost = path_cost[beam]
        backpointers.append(
            (parent[beam], pos[beam], arc[beam], np.flatnonzero(is_last[beam]))
        )
        if len(backpointers) == _WINDOW or step + 1 == n_steps:
            windows.append(_backtrack(backpointers, best_arcs))
            backpointers = []

    best_paths = np.zeros(0, np.int64)
    for finished, entry_indices, last_pos, arcs in reversed(windows):
        best_arcs[last_pos[best_paths] - np.arange(len(arcs))[:, None]] = arcs[
            :, best_paths
        ]
        best_paths = np.concatenate([finished, entry_indices[best_paths]])
    return candidates[np.arange(len(candidates)), best_arcs]


def _split_into_spans(
    texts: pa.StringArray, trie: ExpectedWordTrie
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened spans of all texts and each text's offset into them."""
    words, offsets = unnest(pc.ascii_split_whitespace(texts))
    words = pc.ascii_trim(words, _SENTENCE_PUNCTUATION)
    is_single_char = pc.utf8_length(words).to_numpy() <= 1
    # Whether the gap before each word, and the one after the last, lies between single characters.
    is_char_gap = np.concatenate(
        [[False], is_single_char[:-1] & is_single_char[1:], [False]]
    )
    is_char_gap[offsets] = False
    in_spaced_run = is_char_gap & (np.roll(is_char_gap, 1) | np.roll(is_char_gap, -1))
    in_split_word = trie.gaps_inside(words, offsets) & ~in_spaced_run[:-1]
    if in_split_word.any():
        prefixed_words = pc.binary_join_element_wise(
            _GAP, words.filter(in_split_word), ""
        )
        words = pc.replace_with_mask(words, in_split_word, prefixed_words)
    span_offsets = np.flatnonzero(~(in_spaced_run | np.append(in_split_word, False)))
    return pc.binary_join(nest(words, span_offsets), " "), np.searchsorted(
        span_offsets, offsets
    )


class Deobfuscator:
    """Decodes text to its most likely unobfuscated form: lowercase words, numbers and spaces."""

    def __init__(self, model: CharacterModel, expected_words: Iterable[str] = ()):
        self._model = model.costs()
        self._expected = ExpectedWordTrie(expected_words)
        self._by_span = WordCache(self._restore_spans)

    def restore(self, texts: pa.StringArray) -> pa.StringArray:
        spans, offsets = _split_into_spans(pc.ascii_lower(texts), self._expected)
        return pc.binary_join(nest(self._by_span(spans), offsets), " ")

    def _restore_spans(self, spans: pa.StringArray) -> pa.StringArray:
        spans = pc.replace_substring(spans, f" {_GAP}", _GAP)
        normalized = [
            unicodedata.normalize("NFKC", span).lower() + " "
            for span in spans.to_pylist()
        ]
        # Batch spans of similar length so that long spans share decoding steps.
        order = np.argsort([*map(len, normalized)])
        normalized = [normalized[n] for n in order]
        codes = code_points("".join(normalized))
        offsets = lengths_to_offsets([*map(len, normalized)])
        batch_bounds = np.searchsorted(
            offsets, np.arange(0, len(codes), _CHARS_PER_BATCH)
        )
        batch_bounds = np.unique(np.append(batch_bounds, len(normalized)))
        decoded = np.concatenate(
            [
                self._decode(codes, offsets[a : b + 1])
                for a, b in zip(batch_bounds, batch_bounds[1:])
            ]
        )
        decoded[offsets[1:] - 1] = ord("\n")
        lines = from_code_points(decoded[decoded != _EMPTY_CODE]).split("\n")[:-1]
        return pa.array(
            [" ".join(lines[n].split()) for n in np.argsort(order)], pa.string()
        )

    def _decode(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Decode consecutive spans, using default candidates for those with no letter or ambiguity.

        All paths converge after an anchor: three unambiguous letters that occur in no expected
        word. Segments that overlap at an anchor can be decoded in parallel with the same result.
        """
        codes = codes[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        candidates, costs = build_lattice(codes, bounds[1:])
        symbols = symbol_table()[codes]
        is_ambiguous = np.isfinite(costs[:, 1:]).any(axis=1)
        fixed_symbols = np.where(is_ambiguous, BOUNDARY, symbols)
        contexts = np.array([np.roll(fixed_symbols, -n) for n in range(ORDER - 1)])
        is_anchor = (contexts != BOUNDARY).all(axis=0) & ~self._expected.has_history[
            tuple(contexts)
        ]
        anchors = np.flatnonzero(is_anchor)
        starts = np.sort(np.append(bounds[:-1], anchors))
        stops = np.sort(np.append(bounds[1:], anchors + ORDER - 1))
        cum_ambiguous = lengths_to_offsets(is_ambiguous)
        cum_letters = lengths_to_offsets(symbols != BOUNDARY)
        needs_decoding = (cum_ambiguous[stops] > cum_ambiguous[starts]) & (
            cum_letters[stops] > cum_letters[starts]
        )
        starts = starts[needs_decoding]
        stops = stops[needs_decoding]
        return viterbi_decode(
            candidates, costs, starts, stops, self._model, self._expected
        )
