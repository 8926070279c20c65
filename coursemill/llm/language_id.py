"""Language identification by cross-parsing (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled reference text. A document is parsed
greedily, left to right, into the longest phrases that occur in that reference. A phrase costs the
bits needed to encode its position and length, which normalizes for reference size. The lowest-cost
language is predicted. A text whose phrase rate exceeds that language's threshold, calibrated on
held-out text, is considered to be in an unknown language.

Thousands of segments are processed at once in numpy using an automaton's dense transition table.
Only one table is materialized at a time, so that hundreds of languages fit in a worker's memory.
Prediction needs no shuffle; only the training passages are shuffled and broadcast.
"""

from dataclasses import dataclass, field
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.batches import Kernel, kernel_udf, lengths_to_offsets, text_or_empty
from coursemill.llm.frames import with_struct_fields

UNDETERMINED = "und"

# Phrases also end at segment boundaries, so that even a single long text is parsed in parallel.
SEGMENT_BYTES = 512
LENGTH_BITS = 8

# Every Nth passage is held out to calibrate a language's threshold.
HOLDOUT_MODULUS = 4

# Any text matches phrases of this length by chance. This sets the default threshold for languages
# with no passages to hold out.
CHANCE_PHRASE_BYTES = 2

# A text whose margin below the threshold is less than this many phrases may be multilingual, and
# is rescored in chunks.
DECISIVE_MARGIN = 10
CHUNK_BYTES = 128

# This byte never occurs in valid UTF-8.
_PADDING = 0xFF


@dataclass(frozen=True)
class LanguageModel:
    """The reference text of each language: lowercase letters and single spaces, in UTF-8.

    `bars` holds each language's threshold in phrases per byte, above which a text is not
    considered a match.
    """

    references: dict[str, bytes]
    bars: dict[str, float] = field(default_factory=dict)


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    passage_chars: int = 512,
    passages_per_language: int = 128,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a reference for every label, using one passage from each sampled text.

    Each label gets up to `passages_per_language` passages of `passage_chars` characters, regardless
    of the number of labels. Sampling is based on text hashes, so it is unaffected by row order and
    duplicates. Rows with a null label or no letters are ignored.
    """
    training_df = labelled_docs.select(
        F.col(label_column).cast("string").alias("lang"),
        text_or_empty(text_column).alias("text"),
    ).filter(F.col("lang").isNotNull())

    start = F.pmod(
        F.hash("draw"), F.greatest(F.length("text") - (passage_chars - 1), F.lit(1))
    )
    passages_df = (
        training_df.withColumn("draw", F.xxhash64("text"))
        .select(
            "lang",
            "draw",
            F.substring("text", start + 1, passage_chars).alias("passage"),
        )
        .groupBy("lang", F.pmod("draw", passages_per_language).alias("slot"))
        .agg(
            F.max(F.struct(F.col("passage").rlike(r"\p{L}"), "draw", "passage")).alias(
                "drawn"
            )
        )
        .select("lang", "slot", "drawn.passage")
        .filter(F.col("passage").rlike(r"\p{L}"))
    )
    passages_by_lang: dict[str, list[str]] = {}
    for lang, _, passage in sorted(passages_df.collect()):
        passages_by_lang.setdefault(lang, []).append(passage)
    return LanguageModel(
        {
            lang: _build_reference(passages)
            for lang, passages in passages_by_lang.items()
        },
        {
            lang: _calibrate_threshold(passages)
            for lang, passages in passages_by_lang.items()
            if len(passages) > 1
        },
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Classify each full text independently, adding `lang_pred` and a `score` from 0 to 1.

    The score is a softmax over the negated costs, in phrases, of all languages and of the predicted
    language's threshold. It is low for text that is too short to classify or in an unknown language.

    Null text, text with no letters, or a model with no languages yields 'und' and 0. Ties go to
    the first language by name. Every row gets its own result, including duplicates. Existing
    `lang_pred` and `score` columns are replaced, and empty input produces empty output.
    """
    return with_struct_fields(docs, _predict_language(docs, model, text_column))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose language score is at least `min_score`.

    The default keeps text that is split evenly between two languages. A model with no languages
    cannot score text, so it only drops rows with no letters.
    """
    if not model.references:
        return docs.filter(F.col(text_column).rlike(r"\p{L}"))
    return docs.filter(
        _predict_language(docs, model, text_column)["score"] >= min_score
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, text_column: str
) -> Column:
    result_type = "struct<lang_pred: string, score: double>"
    predict_udf = kernel_udf(
        docs.sparkSession, result_type, _build_predictor, model.references, model.bars
    )
    return predict_udf(text_or_empty(text_column))


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize each text to lowercase words, separated and surrounded by single spaces."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    return [b" %s " % text.strip() for text in normalized.cast(pa.binary()).to_pylist()]


def _build_reference(passages: list[str]) -> bytes:
    return _normalize_texts(pa.array([" ".join(passages)]))[0]


def _calibrate_threshold(passages: list[str]) -> float:
    """Return the midpoint of the median phrases per byte of held-out and reversed passages.

    Reversing the held-out passages simulates a foreign language: same letters, different words.
    """
    train_passages = [
        passage for i, passage in enumerate(passages) if i % HOLDOUT_MODULUS
    ]
    held_out = passages[::HOLDOUT_MODULUS]
    texts = _normalize_texts(
        pa.array(held_out + [passage[::-1] for passage in held_out])
    )
    rates = count_phrases(
        texts, [build_phrase_parser(_build_reference(train_passages))]
    )[:, 0] / list(map(len, texts))
    return float(np.median(rates.reshape(2, -1), axis=1).mean())


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return the transitions of the minimal suffix automaton (Blumer, 1985).

    Every substring of `symbols` has a path from state 0.
    """
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


class PhraseParser(NamedTuple):
    """A byte-to-symbol map and an automaton's transitions from `states` on `symbols` to `targets`.

    Symbol 0 is padding, and 1 is any byte that does not occur in the reference.
    """

    symbol_of: np.ndarray
    states: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    def table(self) -> np.ndarray:
        """Build a dense transition table mapping (state, symbol) to the next state's row offset.

        The first rows, one per symbol, indicate that a new phrase has just started with that
        symbol. The remaining rows are the automaton's states.
        """
        n_symbols = int(self.symbol_of.max()) + 1
        n_states = int(self.targets.max()) + 1
        table = np.tile(
            np.arange(n_symbols, dtype=np.int32) * n_symbols, (n_symbols + n_states, 1)
        )
        table[n_symbols + self.states, self.symbols] = (
            n_symbols + self.targets
        ) * n_symbols
        table[2:n_symbols] = table[table[n_symbols, 2:] // n_symbols]
        return table


def build_phrase_parser(reference: bytes) -> PhraseParser:
    data = np.frombuffer(reference, np.uint8)
    alphabet = np.unique(data)
    byte_to_symbol = np.ones(256, np.uint8)
    byte_to_symbol[_PADDING], byte_to_symbol[alphabet] = 0, np.arange(
        2, len(alphabet) + 2
    )

    transitions = _build_suffix_automaton(byte_to_symbol[data].tolist())
    states = np.repeat(
        np.arange(len(transitions), dtype=np.int32), list(map(len, transitions))
    )
    symbols = np.fromiter(chain.from_iterable(transitions), np.uint8)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int32)
    return PhraseParser(byte_to_symbol, states, symbols, targets)


def count_phrases(texts: list[bytes], parsers: list[PhraseParser]) -> np.ndarray:
    """Return phrase counts with a row per text and a column per parser. Texts must be non-empty."""
    n_segments = [-(-len(text) // SEGMENT_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(n * SEGMENT_BYTES, bytes([_PADDING]))
        for text, n in zip(texts, n_segments)
    )
    bytes_by_position = (
        np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES).T.copy()
    )
    counts = np.zeros((len(parsers), bytes_by_position.shape[1]), np.int32)
    for parser_counts, parser in zip(counts, parsers):
        byte_to_symbol = parser.symbol_of
        table = parser.table()
        n_symbols = table.shape[1]
        states = np.zeros(bytes_by_position.shape[1], np.int32)
        for current_bytes in bytes_by_position:
            states = table.take(states + byte_to_symbol.take(current_bytes))
            parser_counts += states < n_symbols * n_symbols
    counts -= (bytes_by_position == _PADDING).sum(axis=0)
    return np.add.reduceat(
        counts, lengths_to_offsets(n_segments)[:-1], axis=1, dtype=np.int64
    ).T


def _pieces(text: bytes) -> list[bytes]:
    """Split the text into two or more roughly equal chunks of at most CHUNK_BYTES."""
    n_chunks = max(2, -(-len(text) // CHUNK_BYTES))
    return [
        text[len(text) * i // n_chunks : len(text) * (i + 1) // n_chunks]
        for i in range(n_chunks)
    ]


def _build_predictor(references: dict[str, bytes], bars: dict[str, float]) -> Kernel:
    parsers = {
        lang: build_phrase_parser(text) for lang, text in sorted(references.items())
    }
    phrase_bits = np.log2([len(references[lang]) for lang in parsers]) + LENGTH_BITS
    labels = pa.array([*parsers, UNDETERMINED], pa.string())
    weights = phrase_bits / phrase_bits.max(initial=1)
    thresholds = np.array([bars.get(lang, 1 / CHANCE_PHRASE_BYTES) for lang in parsers])

    def compute_costs_and_margins(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cost per language and phrase margin below the best one's threshold."""
        phrase_counts = count_phrases(texts, list(parsers.values()))
        costs = phrase_counts * weights
        best_langs = costs.argmin(axis=1)
        return (
            costs,
            thresholds[best_langs] * list(map(len, texts))
            - phrase_counts[np.arange(len(texts)), best_langs],
        )

    def predict(texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), len(parsers))
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if parsers and has_letters.any():
            normalized = _normalize_texts(texts.filter(has_letters))
            costs, margins = compute_costs_and_margins(normalized)
            if ambiguous_texts := list(
                compress(normalized, is_ambiguous := margins < DECISIVE_MARGIN)
            ):
                chunks = list(map(_pieces, ambiguous_texts))
                chunk_offsets = lengths_to_offsets(list(map(len, chunks)))[:-1]
                chunked_margins = np.add.reduceat(
                    compute_costs_and_margins(list(chain.from_iterable(chunks)))[1],
                    chunk_offsets,
                )
                margins[is_ambiguous] = np.maximum(
                    margins[is_ambiguous], chunked_margins
                )
            baseline_costs = costs.min(axis=1) + margins
            log_evidence = np.logaddexp.reduce(
                -np.column_stack([costs, baseline_costs]), axis=1
            )
            predictions[has_letters] = costs.argmin(axis=1)
            scores[has_letters] = np.exp(
                np.minimum(-costs.min(axis=1) - log_evidence, 0)
            )
        return pa.StructArray.from_arrays(
            [labels.take(predictions), scores], ["lang_pred", "score"]
        )

    return predict
