"""Restore text obfuscated by leetspeak, spacing or repetition using a noisy channel model.

Each character can be kept, replaced with a look-alike letter, or deleted. These candidates form a lattice.
Viterbi decoding finds the most likely path under the channel model and a character language model fit on the corpus.
All costs are negative log probabilities (natural log).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stockyard.llm.batches import chunk_texts, map_batches, map_texts, find_run_starts
from stockyard.llm.documents import to_utf8_bytes

# Maps each character to the letters it can substitute for: leetspeak, then Cyrillic homoglyphs.
LOOKALIKES = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "!": "il", "|": "li", "+": "t", "(": "c", "€": "e"},
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}
SEPARATORS = " .-_*/~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel model costs for look-alike substitutions and inserted characters.
_LOOKALIKE_COST = 2.0
_STRETCHED_COST, _DOUBLED_COST = 0.3, 5.0
_SPELLED_OUT_COST, _BROKEN_WORD_COST = 0.3, 4.0

# The language model encodes a-z as symbols 1-26 and all other characters by character class.
_SPACE = 0
_ACCENTED = 27
_OTHER_LETTER = 28
_DIGIT = 29
_STOP = 30
_OTHER = 31
_LAST_LATIN_LETTER = "ɏ"
_SYMBOL_BITS, _CONTEXT = 5, 3
_SYMBOLS = 1 << _SYMBOL_BITS
_STATES = 1 << _SYMBOL_BITS * _CONTEXT

_KEEP = 0
_DROP = 1
_AS_LETTER = slice(2, 4)
_READINGS = 4
_PART_POSITIONS = 128
_TABLE_SIZE = 0x20001
_GAP = "\n" * _CONTEXT


class Alphabet:
    """Lookup tables indexed by code point. Higher code points, mostly ideographs, are clipped to the last entry."""

    def __init__(self):
        chars = [*map(chr, range(_TABLE_SIZE))]
        self._fold = np.array(
            [
                ord(_normalize_char(char)) - codepoint
                for codepoint, char in enumerate(chars)
            ],
            np.int32,
        )
        self._symbol = np.array([*map(_symbol, chars)], np.uint8)
        self._letters = np.zeros((_TABLE_SIZE, 2), np.uint8)
        for char, letters in LOOKALIKES.items():
            self._letters[ord(char), : len(letters)] = [*map(ord, letters)]
        self._is_lookalike = self._letters[:, 0] > 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points of all texts, with `_GAP` around each, and the start offset of each gap."""
        decoded = [text.decode(errors="replace") for text in texts]
        codepoints = np.frombuffer(
            _GAP.join(["", *decoded, ""]).encode("utf-32-le"), "<i4"
        )
        gap_offsets = np.cumsum([0, *[len(text) + len(_GAP) for text in decoded]])
        return codepoints + self._fold.take(codepoints, mode="clip"), gap_offsets

    def symbols(self, codepoints: np.ndarray) -> np.ndarray:
        return self._symbol.take(codepoints, mode="clip")

    def is_letter(self, codepoints: np.ndarray) -> np.ndarray:
        symbols = self.symbols(codepoints)
        return (symbols > _SPACE) & (symbols <= _OTHER_LETTER)

    def is_lookalike(self, codepoints: np.ndarray) -> np.ndarray:
        return self._is_lookalike.take(codepoints, mode="clip")

    def letters(self, codepoints: np.ndarray) -> np.ndarray:
        """Return up to two look-alike letters for each character, padded with 0."""
        return self._letters.take(codepoints, axis=0, mode="clip")


@dataclass(frozen=True)
class Deobfuscator:
    alphabet: Alphabet
    gram_costs: np.ndarray

    def restored(self, text: Column) -> Column:
        """Return the most likely original text in lowercase, or an empty string for null."""
        return map_texts(text, self.restore, "string")

    def restore(self, texts: list[bytes]) -> list[str]:
        codepoints, gap_offsets = self.decode(texts)
        joined = codepoints.astype("<i4").tobytes().decode("utf-32-le")
        return [joined[start + len(_GAP) : end] for start, end in pairwise(gap_offsets)]

    def decode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the restored texts in the same format as `Alphabet.encode`."""
        alphabet = self.alphabet
        codepoints, gap_offsets = alphabet.encode(texts)
        is_lookalike = alphabet.is_lookalike(codepoints)
        deletion_costs = _deletion_costs(
            codepoints, alphabet.is_letter(codepoints) | is_lookalike
        )
        positions, is_first = _find_ambiguous_segments(
            is_lookalike | (deletion_costs < np.inf)
        )

        candidates = np.column_stack(
            [
                codepoints[positions],
                codepoints[positions],
                alphabet.letters(codepoints[positions]),
            ]
        )
        costs = np.zeros((len(positions), _READINGS), np.float32)
        costs[:, _DROP] = deletion_costs[positions]
        costs[:, _AS_LETTER] = np.where(
            candidates[:, _AS_LETTER], _LOOKALIKE_COST, np.inf
        )
        contexts = _encode_ngrams(
            [
                alphabet.symbols(codepoints[positions[is_first] - lag])
                for lag in range(_CONTEXT, 0, -1)
            ]
        )
        best_path = viterbi(
            alphabet.symbols(candidates), costs, is_first, contexts, self.gram_costs
        )

        codepoints[positions] = candidates[np.arange(len(positions)), best_path]
        dropped = positions[best_path == _DROP]
        return np.delete(codepoints, dropped), gap_offsets - np.searchsorted(
            dropped, gap_offsets
        )


def fit(docs: DataFrame) -> Deobfuscator:
    """Fit a character 4-gram model on all texts. The model has 2^20 entries regardless of corpus size."""
    alphabet = Alphabet()

    def count_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        counts = np.zeros(_STATES * _SYMBOLS, np.int64)
        for texts in (texts for batch in batches for texts in chunk_texts(batch[0])):
            symbols = alphabet.symbols(alphabet.encode(texts)[0])
            np.add.at(
                counts,
                _encode_ngrams(
                    [
                        symbols[i : len(symbols) - _CONTEXT + i]
                        for i in range(_CONTEXT + 1)
                    ]
                ),
                1,
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_batches(
        docs.select(to_utf8_bytes(col("text")).alias("text")),
        count_ngrams,
        "gram long, occurrences long",
    )
    totals = partial_counts.groupBy("gram").sum("occurrences").toArrow()
    counts = np.zeros(_STATES * _SYMBOLS)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    probabilities = _witten_bell_smooth(counts.reshape([_SYMBOLS] * (_CONTEXT + 1)))
    return Deobfuscator(alphabet, -np.log(probabilities).astype(np.float32).ravel())


def viterbi(
    symbols: np.ndarray,
    costs: np.ndarray,
    is_first: np.ndarray,
    contexts: np.ndarray,
    gram_costs: np.ndarray,
) -> np.ndarray:
    """Decode a batch of lattices and return the candidate index at each position of the minimum-cost paths.

    `symbols` and `costs` have one row per position and one column per candidate. `is_first` marks the start of each
    lattice, and `contexts` holds the symbols preceding it. A path's state is its most recently emitted symbols.

    Long lattices are split into chunks that are decoded in parallel, initially from a guessed state. Each chunk is then
    rerun from the survivor paths of the previous chunk until those converge, so the result matches a single sequential
    pass. Paths quickly become independent of their initial state, so one rerun is usually enough.
    """
    indices = np.arange(len(is_first))
    is_last = np.roll(is_first, -1)
    depth = indices - np.maximum.accumulate(indices * is_first)
    is_split = (depth % _PART_POSITIONS == _PART_POSITIONS - 1) & ~is_last
    trellis = _Trellis(symbols, costs, gram_costs, is_last, is_split)
    splits = np.flatnonzero(is_split)
    starts = np.append(np.flatnonzero(is_first), splits + 1)
    survivors = trellis.run(
        starts, np.append(contexts, 0 * splits), np.zeros(len(starts))
    )
    is_single_chunk = is_last[survivors.position] & (
        depth[survivors.position] < _PART_POSITIONS
    )
    last_steps = survivors.step[is_single_chunk].tolist()
    survivors = survivors[~is_single_chunk]

    propagated, backpointers = {}, {}
    while len(survivors):
        pending = []
        for end, paths in groupby(sorted(survivors.tolist()), itemgetter(0)):
            _, states, path_costs, steps, entry_states = zip(*paths, strict=True)
            backpointers[end] = dict(
                zip(states, zip(steps, entry_states, strict=True), strict=True)
            )
            relative_costs = [round(cost - min(path_costs), 9) for cost in path_costs]
            next_paths = [
                (end + 1, *path) for path in zip(states, relative_costs, strict=True)
            ]
            if is_split[end] and next_paths != propagated.get(end):
                propagated[end] = next_paths
                pending += next_paths
        survivors = (
            trellis.run(*map(np.array, zip(*pending, strict=True))) if pending else ()
        )

    state = None
    for end in sorted(backpointers, reverse=True):
        step, state = (
            backpointers[end].popitem()[1] if is_last[end] else backpointers[end][state]
        )
        last_steps.append(step)
    return trellis.readings(np.array(last_steps, int))


class _Trellis:
    """Viterbi trellis that records each survivor step as (position, candidate, previous step) for backtracking."""

    def __init__(
        self,
        symbols: np.ndarray,
        costs: np.ndarray,
        gram_costs: np.ndarray,
        is_last: np.ndarray,
        is_split: np.ndarray,
    ):
        self._symbols = symbols
        self._costs = costs
        self._gram_costs = gram_costs
        self._is_last = is_last
        self._is_end = is_last | is_split
        self._trail = bytearray()
        self._n_steps = 0

    def run(
        self, position: np.ndarray, state: np.ndarray, cost: np.ndarray
    ) -> np.recarray:
        """Extend paths to the end of their chunks. Return the survivors with their last `step` and `entry` state."""
        step, entry_state = np.full(len(position), -1), state
        finished = [
            [column[:0] for column in (position, state, cost, step, entry_state)]
        ]
        while len(position):
            path, candidate = np.nonzero(self._costs[position] < np.inf)
            position, is_emitted = position[path], candidate != _DROP
            gram = state[path] << _SYMBOL_BITS | self._symbols[position, candidate]
            cost = (
                cost[path]
                + self._costs[position, candidate]
                + is_emitted * self._gram_costs[gram]
            )
            state = np.where(is_emitted, gram % _STATES, state[path])

            merge_keys = position * _STATES + state * ~self._is_last[position]
            sort_order = np.lexsort((cost, merge_keys))
            best = sort_order[find_run_starts(merge_keys[sort_order])]
            self._trail += np.array(
                [position[best], candidate[best], step[path[best]]], np.int32
            ).T.tobytes()
            paths = (
                position[best],
                state[best],
                cost[best],
                self._n_steps + np.arange(len(best)),
                entry_state[path[best]],
            )
            self._n_steps += len(best)
            if (is_done := self._is_end[position[best]]).any():
                finished.append([column[is_done] for column in paths])
                paths = [column[~is_done] for column in paths]
            position, state, cost, step, entry_state = paths[0] + 1, *paths[1:]
        columns = [*map(np.concatenate, zip(*finished, strict=True))]
        return np.rec.fromarrays(columns, names="position, state, cost, step, entry")

    def readings(self, steps: np.ndarray) -> np.ndarray:
        """Backtrack from the given final steps and return the candidate index at each position."""
        position, candidate, prev_step = (
            np.frombuffer(self._trail, np.int32).reshape(-1, 3).T
        )
        best_path = np.full(len(self._costs), _KEEP)
        while len(steps):
            best_path[position[steps]] = candidate[steps]
            steps = prev_step[steps][prev_step[steps] >= 0]
        return best_path


def _deletion_costs(codepoints: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Return the cost of deleting each character, or infinity where the channel model allows no insertion."""
    costs = np.full(len(codepoints), np.inf, np.float32)
    repeats = np.flatnonzero((codepoints[1:] == codepoints[:-1]) & in_word[1:]) + 1
    is_elongated = (codepoints[repeats] == codepoints[repeats - 2]) | (
        codepoints[repeats] == codepoints[repeats + 1]
    )
    costs[repeats] = np.where(is_elongated, _STRETCHED_COST, _DOUBLED_COST)

    breaks = np.flatnonzero(in_word[:-2] & ~in_word[1:-1] & in_word[2:]) + 1
    breaks = breaks[np.isin(codepoints[breaks], [*map(ord, SEPARATORS)])]
    costs[breaks[codepoints[breaks] != ord(" ")]] = _BROKEN_WORD_COST
    costs[breaks[~in_word[breaks - 2] & ~in_word[breaks + 2]]] = _SPELLED_OUT_COST
    return costs


def _find_ambiguous_segments(is_ambiguous: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions that need decoding and a mask of those that start a lattice.

    After `_CONTEXT` unambiguous characters, all paths converge to the same state, so the text splits into
    independent segments that are each decoded as a unit.
    """
    has_ambiguous_context = np.zeros_like(is_ambiguous)
    for lag in range(1, _CONTEXT + 1):
        has_ambiguous_context[lag:] |= is_ambiguous[:-lag]
    positions = np.flatnonzero(is_ambiguous | has_ambiguous_context)
    return positions, ~has_ambiguous_context[positions]


def _encode_ngrams(columns: list[np.ndarray]) -> np.ndarray:
    grams = columns[0].astype(np.int32)
    for symbols in columns[1:]:
        grams = grams << _SYMBOL_BITS | symbols
    return grams


def _witten_bell_smooth(counts: np.ndarray) -> np.ndarray:
    """Return P(last symbol | context), recursively interpolated with the lower-order model."""
    lower_order = (
        _witten_bell_smooth(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    n_distinct = np.maximum(np.count_nonzero(counts, axis=-1, keepdims=True), 1)
    return (counts + n_distinct * lower_order) / (
        counts.sum(axis=-1, keepdims=True) + n_distinct
    )


def _normalize_char(char: str) -> str:
    """Lowercase and NFKC-normalize a character (e.g. full-width, bold or circled forms), unless that expands it."""
    normalized = unicodedata.normalize("NFKC", char).lower()
    return normalized if len(normalized) == 1 else char


def _symbol(char: str) -> int:
    if "a" <= char <= "z":
        return ord(char) - ord("a") + 1
    if char.isalpha():
        return _ACCENTED if char <= _LAST_LATIN_LETTER else _OTHER_LETTER
    if char.isspace():
        return _SPACE
    if char.isdigit():
        return _DIGIT
    return _STOP if char in ".,;:!?" else _OTHER
