"""Heuristic labelling functions and hashed features for the quality classifier."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from farecraft.llm.arrays import to_numpy, splitmix64_mix, value_counts
from farecraft.llm.words import TokenizedTexts, hash_strings

POOR, GOOD = 0, 1

# Punctuation that normally surrounds a word in prose, one or two characters at a time.
_PROSE_PUNCTUATION = ".,;:!?\"'()«»“”‘’„¿¡…。，、"
_SENTENCE_TERMINATORS = ".!?…。"
# Bit flags that make up a token's shape.
_HAS_LETTER = 1
_CAPITALS = 2
_TITLE = 4
_CLUTTERED = 8
_ENDS_SENTENCE = 16
_SHORT = 32
_ECHO = 64
_NUM_SHAPES = 128


class TextStats(NamedTuple):
    """Per-text token count and the fraction of tokens with each property."""

    tokens: np.ndarray
    plain: np.ndarray
    letterless: np.ndarray
    capitals: np.ndarray
    cluttered: np.ndarray
    sentence_ends: np.ndarray
    short_words: np.ndarray
    echoes: np.ndarray
    commonest: np.ndarray
    distinct_triples: np.ndarray


class Labeller(NamedTuple):
    """A labelling function that votes for ``label`` where ``fires`` is true, and otherwise abstains."""

    name: str
    label: int
    fires: Callable[[TextStats], np.ndarray]


LABELLERS = (
    Labeller("few_plain_words", POOR, lambda stats: stats.plain < 0.6),
    Labeller("tokens_without_letters", POOR, lambda stats: stats.letterless > 0.25),
    Labeller("shouting", POOR, lambda stats: stats.capitals > 0.4),
    Labeller("symbol_clutter", POOR, lambda stats: stats.cluttered > 0.25),
    Labeller("stuttering", POOR, lambda stats: stats.echoes > 0.25),
    Labeller(
        "one_token_dominates",
        POOR,
        lambda stats: (stats.tokens >= 20) & (stats.commonest > 0.25),
    ),
    Labeller("repeated_phrases", POOR, lambda stats: stats.distinct_triples < 0.5),
    Labeller(
        "no_sentences",
        POOR,
        lambda stats: (stats.tokens >= 50) & (stats.sentence_ends < 0.01),
    ),
    Labeller("mostly_plain_words", GOOD, lambda stats: stats.plain > 0.8),
    Labeller("has_function_words", GOOD, lambda stats: stats.short_words > 0.15),
    Labeller(
        "has_sentences",
        GOOD,
        lambda stats: (stats.sentence_ends > 0.03) & (stats.cluttered < 0.1),
    ),
    Labeller(
        "varied_wording",
        GOOD,
        lambda stats: (stats.distinct_triples > 0.8) & (stats.commonest < 0.2),
    ),
)


def token_shapes(tokens: TokenizedTexts) -> np.ndarray:
    """Return a bitmask of language-independent shape features for each token, in order."""
    vocabulary = tokens.vocabulary
    trimmed = pc.utf8_trim(vocabulary, _PROSE_PUNCTUATION)
    length, trimmed_length = (
        to_numpy(pc.utf8_length(strings)) for strings in (vocabulary, trimmed)
    )
    n_terminators = length - to_numpy(
        pc.utf8_length(pc.utf8_rtrim(vocabulary, _SENTENCE_TERMINATORS))
    )
    is_word = to_numpy(
        pc.match_substring_regex(trimmed, r"^[\pL\pM\pN]+(\pP[\pL\pM\pN]+)*$")
    )
    shapes = (
        _HAS_LETTER * to_numpy(pc.match_substring_regex(trimmed, r"\pL"))
        + _CAPITALS * (to_numpy(pc.utf8_is_upper(trimmed)) & (trimmed_length > 1))
        + _TITLE * to_numpy(pc.utf8_is_title(trimmed))
        + _CLUTTERED * (~is_word | (n_terminators > 1))
        + _ENDS_SENTENCE * (n_terminators == 1)
        + _SHORT * (trimmed_length <= 3)
    )[tokens.ids]
    same_text = tokens.owners[1:] == tokens.owners[:-1]
    shapes[1:] += _ECHO * (same_text & (tokens.ids[1:] == tokens.ids[:-1]))
    return shapes


def _lag_within_text(tokens: TokenizedTexts, values: np.ndarray) -> np.ndarray:
    """Return the previous token's value within each text, or 0 for a text's first token."""
    lagged = np.zeros_like(values)
    lagged[1:] = values[:-1] * (tokens.owners[1:] == tokens.owners[:-1])
    return lagged


def compute_text_stats(tokens: TokenizedTexts, shapes: np.ndarray) -> TextStats:
    """Compute the per-text statistics used by the labellers."""
    n_texts = len(tokens.counts)
    sizes = np.maximum(tokens.counts, 1)
    shape_counts = np.bincount(
        tokens.owners * _NUM_SHAPES + shapes, minlength=n_texts * _NUM_SHAPES
    )

    def token_fraction(required: int = 0, excluded: int = 0) -> np.ndarray:
        shape_mask = np.arange(_NUM_SHAPES) & (required | excluded) == required
        return shape_counts.reshape(n_texts, _NUM_SHAPES) @ shape_mask / sizes

    text_token_keys, term_counts = value_counts(tokens.owners << 32 | tokens.ids)
    max_term_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_counts, text_token_keys >> 32, term_counts)
    trigrams = unigrams = tokens.ids.astype(np.uint64) + 1
    for _ in range(2):
        trigrams = splitmix64_mix(_lag_within_text(tokens, trigrams)) + unigrams
    trigrams, _ = value_counts(
        tokens.owners << 44 | (splitmix64_mix(trigrams) >> 20).astype(np.int64)
    )
    noise_flags = _CAPITALS | _CLUTTERED | _ECHO
    return TextStats(
        tokens=tokens.counts,
        plain=token_fraction(_HAS_LETTER, noise_flags),
        letterless=token_fraction(excluded=_HAS_LETTER),
        capitals=token_fraction(_CAPITALS),
        cluttered=token_fraction(_CLUTTERED),
        sentence_ends=token_fraction(_ENDS_SENTENCE, noise_flags),
        short_words=token_fraction(_HAS_LETTER | _SHORT, noise_flags),
        echoes=token_fraction(_ECHO),
        commonest=max_term_counts / sizes,
        distinct_triples=np.bincount(trigrams >> 44, minlength=n_texts) / sizes,
    )


def hashed_features(
    tokens: TokenizedTexts, shapes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash tokens, shapes, shape bigrams and text length into a sparse feature matrix.

    Returns ``(text index, bucket, value)`` arrays in COO format. Values are square roots of
    relative frequencies, so row norms are roughly independent of text length.
    """
    word_buckets = hash_strings(pc.utf8_lower(tokens.vocabulary)) % n_buckets
    pattern_buckets = (
        splitmix64_mix(np.arange(_NUM_SHAPES * (_NUM_SHAPES + 2), dtype=np.uint64))
        % n_buckets
    )
    length_bins = _NUM_SHAPES + np.frexp(tokens.counts)[1][tokens.owners]
    shape_bigrams = (_lag_within_text(tokens, shapes) + 2) * _NUM_SHAPES + shapes
    columns = np.stack(
        (
            word_buckets[tokens.ids],
            *pattern_buckets[np.stack((shapes, shape_bigrams, length_bins))],
        )
    )
    flat_indices, counts = value_counts(
        (tokens.owners * n_buckets + columns.astype(np.int64)).ravel()
    )
    text_indices, columns = np.divmod(flat_indices, n_buckets)
    return text_indices, columns, np.sqrt(counts / tokens.counts[text_indices])
