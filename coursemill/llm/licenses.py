"""License detection using templates with optional and replaceable regions.

Each template is compiled into a word-level nondeterministic finite automaton (NFA). A span of text
matches only if it contains all required words in order, so a license with one word changed does
not match the original. Scanning is map-only and needs no shuffle.
"""

import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from coursemill.llm.batches import Kernel, kernel_udf, text_or_empty
from coursemill.llm.frames import with_struct_fields
from coursemill.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES

# A word is a run of ASCII digits, ASCII letters and any non-ASCII characters.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_TEMPLATE_TOKEN_PATTERN = re.compile(r"<[^<>]*>|[^\[\]{|}<>]+|.")
_PLACEHOLDER_PATTERN = re.compile(r"<\w+:(\d+)-(\d+)>")
_WILDCARD = None

_SCAN_SCHEMA = """struct<n_words: bigint, coverage: double,
    matches: array<struct<first_word: bigint, n_words: bigint, template: int, label: string>>>"""
_MATCH_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "template": pa.int32(),
        "label": pa.string(),
    }
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_NAMES + LICENSE_NOTICES,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, license `matches`, and `coverage` (the fraction of words in any match).

    Each match has its zero-based `first_word`, `n_words`, `template` index and `label`, and matches
    are sorted by those fields. They may overlap, but a match contained in another match of the same
    template is dropped. See `license_templates` for the template syntax.

    A null or empty text has no words, no matches and a coverage of 0. Texts are never truncated,
    and every row gets a result, including duplicates. Existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame.
    """
    for _, template in templates:
        _Automaton(template)
    scan_udf = kernel_udf(
        docs.sparkSession, _SCAN_SCHEMA, _build_scanner, list(templates)
    )
    return with_struct_fields(docs, scan_udf(text_or_empty(text_column)))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


class _Automaton:
    """An NFA with a start state and one state for each word that a template can consume."""

    def __init__(self, template: str):
        self._moves: list[dict] = [{}]
        # For each state, the words required on every path to it.
        self._needs = [frozenset()]
        self._accepting, delimiter = self._compile(
            iter(_TEMPLATE_TOKEN_PATTERN.findall(template)), {0}
        )
        if delimiter or 0 in self._accepting or _WILDCARD in self._moves[0]:
            raise ValueError(
                f"A template must be balanced and start with wording: {template!r}"
            )
        self.mandatory = frozenset.intersection(
            *(self._needs[s] for s in self._accepting)
        )

    def _consume(self, word: bytes | None, frontier: set[int]) -> set[int]:
        new_state = len(self._moves)
        for state in frontier:
            self._moves[state].setdefault(word, []).append(new_state)
        self._moves.append({})
        required = frozenset.intersection(*(self._needs[state] for state in frontier))
        self._needs.append(required if word is _WILDCARD else required | {word})
        return {new_state}

    def _compile(
        self, tokens: Iterator[str], frontier: set[int]
    ) -> tuple[set[int], str]:
        """Compile tokens up to a closing delimiter; return the new frontier and that delimiter."""
        for token in tokens:
            if token in ("]", "|", "}"):
                return frontier, token
            if token in ("[", "{"):
                reachable = set(frontier) if token == "[" else set()
                delimiter = "|"
                while delimiter == "|":
                    branch_frontier, delimiter = self._compile(tokens, frontier)
                    reachable |= branch_frontier
                if token + delimiter not in ("[]", "{}"):
                    raise ValueError(f"A template's '{token}' is not closed.")
                frontier = reachable
            elif placeholder := _PLACEHOLDER_PATTERN.fullmatch(token):
                states_by_length = [frontier]
                for _ in range(int(placeholder[2])):
                    states_by_length.append(
                        self._consume(_WILDCARD, states_by_length[-1])
                    )
                frontier = set().union(*states_by_length[int(placeholder[1]) :])
            elif token[0] in "<>":
                raise ValueError(
                    f"A replaceable region must look like <name:1-5>: {token!r}"
                )
            else:
                for word in _words(token.encode()):
                    frontier = self._consume(word, frontier)
        return frontier, ""

    def spans(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Return the start and end offsets of each matching span not contained in another."""
        matches, start_by_state, initial_transitions = [], {}, self._moves[0]
        for pos, word in enumerate(words):
            if not start_by_state and word not in initial_transitions:
                continue
            active, start_by_state = {**start_by_state, 0: pos}, {}
            for state, start in active.items():
                transitions = self._moves[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_WILDCARD, ()),
                ):
                    start_by_state[target] = min(
                        start, start_by_state.get(target, start)
                    )
            if starts := [
                start_by_state[s] for s in self._accepting & start_by_state.keys()
            ]:
                while matches and matches[-1][0] >= min(starts):
                    matches.pop()
                matches.append((min(starts), pos + 1))
        return matches


def _build_scanner(templates: list[tuple[str, str]]) -> Kernel:
    automata = [_Automaton(template) for _, template in templates]
    vocabulary = frozenset().union(*(automaton.mandatory for automaton in automata))

    def scan(text: bytes) -> tuple:
        words = _words(text)
        present_words = vocabulary.intersection(words)
        matches = sorted(
            (start, end - start, template_index, templates[template_index][0])
            for template_index, automaton in enumerate(automata)
            if automaton.mandatory <= present_words
            for start, end in automaton.spans(words)
        )
        covered = {pos for start, n, *_ in matches for pos in range(start, start + n)}
        return len(words), len(covered) / max(len(words), 1), matches

    result_type = pa.struct(
        {
            "n_words": pa.int64(),
            "coverage": pa.float64(),
            "matches": pa.list_(_MATCH_TYPE),
        }
    )
    return lambda texts: pa.array(
        map(scan, texts.cast(pa.binary()).to_pylist()), result_type
    )
