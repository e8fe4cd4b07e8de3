"""Fuzzy matching of lexicon terms in texts, with a context-based abuse score for each match."""

from __future__ import annotations

import math
import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from riskspark.llm.arrays import sizes_to_offsets

ONE_EDIT_FROM, TWO_EDITS_FROM = 4, 9
MAX_STATES = 200_000
CONTEXT_WORDS = 6
CONTEXT_CHARACTERS = 120

# Characters used to mask a letter in the middle of a word.
MASK_CHARACTERS = "@$*!#"
# Context words indicating that a term is being reported or discussed, or is directed at the reader.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quoted quote reported described word words term terms slur insult "
    "sagte nannte wort dit appelé mot dijo llamó palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yours yourself dich dein vous toi eres usted".split()
)
# Log-odds that a match is abuse rather than a mention: the baseline, then the adjustment for each context cue.
PLAIN_ODDS = 2.0
QUOTED_ODDS = -4.0
REPORTED_ODDS = -2.5
ADDRESSED_ODDS = 1.5

_OPEN_QUOTE = re.compile(
    r"""(?:[“„«‘`]|(?<![^\s(\[:])["'](?!\s))(?:[^"'“”„«»‘’`\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^\n]*?["'“”»’`](?!\w)""")
_QUOTED_LINE = re.compile(r"\n>[^\n]*\Z")
_WORD = re.compile(r"\w+")

_DEAD, _START, _UNKNOWN = 0, 1, -1
_DEAD_STATE = 0


class LexiconMatch(NamedTuple):
    """A ``word`` at character offset ``start`` of the text at index ``row``, with edit distance ``edits`` to ``term``."""

    row: int
    start: int
    word: str
    term: str
    edits: int
    abuse: float


def max_edit_distance(term: str) -> int:
    """Return the maximum edit distance allowed for ``term``. Longer terms allow more edits."""
    return (len(term) >= ONE_EDIT_FROM) + (len(term) >= TWO_EDITS_FROM)


class LexiconAutomaton:
    """The intersection of a Levenshtein automaton with the trie of the lower-case terms.

    A state is the set of trie nodes reachable from the input read so far, each with its minimum edit count. States and
    transitions are built lazily and cached in a transition table, through which all words in a batch advance together.

    Transposing two adjacent letters counts as one edit: reading the first leads to a node with the other marked as
    pending. A pending symbol of ``_DEAD_STATE`` means that no transposition is in progress.
    """

    def __init__(self, terms: Sequence[str]) -> None:
        alphabet = {
            letter: symbol
            for symbol, letter in enumerate(sorted(set("".join(terms))), 1)
        }
        self._symbols = np.zeros(sys.maxunicode + 1, np.int32)
        for letter, symbol in alphabet.items():
            self._symbols[
                [
                    ord(variant)
                    for variant in (letter, letter.upper())
                    if variant.lower() == letter
                ]
            ] = symbol
        self._n_symbols = len(alphabet) + 1

        self._children = [{}]
        self._slack = [0]
        self._terms = {}
        for term in terms:
            path = [0]
            for letter in term:
                path.append(
                    self._children[path[-1]].setdefault(
                        alphabet[letter], len(self._children)
                    )
                )
                if path[-1] == len(self._children):
                    self._children.append({})
                    self._slack.append(0)
            for node in path:
                self._slack[node] = max(self._slack[node], max_edit_distance(term))
            self._terms[path[-1]] = term
        self._forget()

    def find(self, texts: Sequence[str]) -> Iterator[LexiconMatch]:
        """Yield every word within the allowed edit distance of a term, in input order, with the closest such term."""
        if len(self._states) > MAX_STATES:
            self._forget()
        joined = "\n".join(["", *texts, ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        starts, ends = _find_word_boundaries(code_points)
        final_states = self._run(code_points, starts, ends)
        accepted = np.flatnonzero(
            np.array([best_match is not None for best_match in self._verdicts])[
                final_states
            ]
        )
        text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        rows = np.searchsorted(text_starts, starts[accepted], "right") - 1
        for word_id, row in zip(accepted.tolist(), rows.tolist()):
            start, end, text = (
                int(starts[word_id] - text_starts[row]),
                int(ends[word_id] - text_starts[row]),
                texts[row],
            )
            edits, term = self._verdicts[final_states[word_id]]
            yield LexiconMatch(
                row,
                start,
                text[start:end].lower(),
                term,
                edits,
                abuse_score(text, start, end),
            )

    def _run(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return each word's final state. Most words reach the dead state within a few characters and stop early."""
        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START, np.int32)
        while len(word_ids):
            transitions = (
                states * self._n_symbols + self._symbols[code_points[positions]]
            )
            states = self._table[transitions]
            if states.min() == _UNKNOWN:
                for transition in np.unique(transitions[states == _UNKNOWN]).tolist():
                    self._build(transition)
                states = self._table[transitions]
            positions = positions + 1
            finished = positions == ends[word_ids]
            final_states[word_ids[finished]] = states[finished]
            active = np.flatnonzero(~finished & (states != _DEAD))
            word_ids = word_ids[active]
            positions = positions[active]
            states = states[active]
        return final_states

    def _forget(self) -> None:
        self._states, self._numbers, self._verdicts = [], {}, []
        self._table = np.full(self._n_symbols, _UNKNOWN, np.int32)
        self._state_of([])
        self._state_of([(0, _DEAD_STATE, 0)])

    def _build(self, transition: int) -> None:
        """Compute and cache a transition, treating its symbol as a match, insertion, substitution or transposition."""
        state, symbol = divmod(transition, self._n_symbols)
        candidates = []
        for (node, pending_symbol), edits in self._states[state]:
            if pending_symbol:
                if symbol == pending_symbol:
                    candidates.append((node, _DEAD_STATE, edits))
                continue
            children = self._children[node]
            if symbol in children:
                candidates.append((children[symbol], _DEAD_STATE, edits))
            if edits < self._slack[node]:
                candidates += [
                    (next_node, _DEAD_STATE, edits + 1)
                    for next_node in (node, *children.values())
                ]
                lookahead = (
                    (skipped, self._children[child])
                    for skipped, child in children.items()
                )
                candidates += [
                    (grandchildren[symbol], skipped, edits + 1)
                    for skipped, grandchildren in lookahead
                    if symbol in grandchildren
                ]
        next_state = self._state_of(candidates)
        self._table[transition] = next_state

    def _state_of(self, candidates: list[tuple[int, int, int]]) -> int:
        """Return the id of the state for these nodes and all nodes reachable by deletions, creating it if needed."""
        min_edits = {}
        while candidates:
            node, pending_symbol, edits = candidates.pop()
            if edits < min_edits.get((node, pending_symbol), self._slack[node] + 1):
                min_edits[node, pending_symbol] = edits
                if not pending_symbol and edits < self._slack[node]:
                    candidates += [
                        (child, _DEAD_STATE, edits + 1)
                        for child in self._children[node].values()
                    ]
        state = tuple(sorted(min_edits.items()))
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            matches = [
                (edits, self._terms[node])
                for (node, pending_symbol), edits in state
                if node in self._terms and not pending_symbol
            ]
            self._verdicts.append(
                min(
                    (
                        match
                        for match in matches
                        if match[0] <= max_edit_distance(match[1])
                    ),
                    default=None,
                )
            )
            if len(self._states) * self._n_symbols > len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
        return self._numbers[state]


def abuse_score(text: str, start: int, end: int) -> float:
    """Score from 0 to 1 how likely it is that ``text[start:end]`` is used abusively rather than quoted or discussed."""
    context_start = start - CONTEXT_CHARACTERS
    before = text[context_start:start] if context_start > 0 else "\n" + text[:start]
    after = text[end : end + CONTEXT_CHARACTERS]
    preceding_words = set(_WORD.findall(before.lower())[-CONTEXT_WORDS:])
    nearby_words = preceding_words | set(_WORD.findall(after.lower())[:CONTEXT_WORDS])
    if _QUOTED_LINE.search(before) or (
        _OPEN_QUOTE.search(before) and _CLOSE_QUOTE.match(after)
    ):
        cue_log_odds = QUOTED_ODDS + REPORTED_ODDS * bool(
            nearby_words & REPORTING_WORDS
        )
    else:
        cue_log_odds = REPORTED_ODDS * bool(
            preceding_words & REPORTING_WORDS
        ) + ADDRESSED_ODDS * bool(nearby_words & SECOND_PERSON_WORDS)
    return 1 / (1 + math.exp(-PLAIN_ODDS - cue_log_odds))


def _find_word_boundaries(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words: runs of letters, marks and digits, with single masks allowed inside."""
    char_classes = _build_character_classes()[code_points]
    in_word = char_classes == 1
    in_word[1:-1] |= (char_classes[1:-1] == 2) & in_word[:-2] & in_word[2:]
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[::2], boundaries[1::2]


@cache
def _build_character_classes() -> np.ndarray:
    char_classes = np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in range(sys.maxunicode + 1)
        ],
        np.uint8,
    )
    char_classes[[ord(mask) for mask in MASK_CHARACTERS]] = 2
    return char_classes
