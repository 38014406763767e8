"""Identify languages by rank-order profiles of character n-grams (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1- to 3-grams, including word boundaries. Each text
is assigned the language whose profile has the smallest out-of-place distance to the text's profile.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farecraft.llm.arrays import lengths_to_offsets, value_counts
from farecraft.llm.texts import (
    with_kernel_columns,
    balanced_slices,
    limit_arrow_batch_size,
    sanitize_text,
)

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_LANGUAGES = 1000

# Small enough that a slice's row count times its alphabet size cubed fits in 63 bits.
_SLICE_BYTES = 128 << 10
# Longer texts are processed in windows of this many characters, and the counts are merged.
_WINDOW_CHARS = 256 << 10
# An n-gram is packed into one integer: three 21-bit code points, left-padded with zeros.
_SHIFTS = (42, 21, 0)

# Maps each language to its n-grams by descending frequency. A space marks a word boundary.
Profiles = Mapping[str, Sequence[str]]


def _pack_ngram(ngram: str) -> int:
    return sum(
        ord(c) << shift for c, shift in zip(ngram.rjust(3, "\0"), _SHIFTS, strict=True)
    )


def _unpack_ngram(number: int) -> str:
    return "".join(chr(number >> shift & 0x1FFFFF) for shift in _SHIFTS).lstrip("\0")


def _normalize_code_point(code_point: int) -> int:
    """Lowercase letters and combining marks, and map anything else to a space."""
    character = chr(code_point)
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _ngram_keys(digits: np.ndarray, group_ids: np.ndarray, base: int) -> np.ndarray:
    """Encode each n-gram ending at or after the third character as a group id and three digits.

    Digit 0 pads short n-grams, and digit 1 represents a space.
    """
    is_letter = digits > 1
    unigrams = group_ids.astype(np.int64) * base**3 + digits[2:]
    bigrams = unigrams + digits[1:-1] * base
    trigrams = bigrams + digits[:-2] * base**2
    return np.r_[
        unigrams[is_letter[2:]],
        bigrams[is_letter[1:-1] | is_letter[2:]],
        trigrams[is_letter[1:-1]],
    ]


class _NgramCounts:
    """N-gram counts per group of texts, sorted by group and then by n-gram."""

    def __init__(self, texts: pa.Array, group_ids: np.ndarray) -> None:
        joined = "  " + " ".join(texts.to_pylist()) + " "
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        digit_lookup = np.bincount(code_points)
        unique_code_points = np.flatnonzero(digit_lookup)
        normalized = [0, *map(_normalize_code_point, unique_code_points.tolist())]
        self._alphabet, digits = np.unique(normalized, return_inverse=True)
        digit_lookup[unique_code_points] = digits[1:]

        base = len(self._alphabet)
        offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        keys = self.counts = np.zeros(0, np.int64)
        for start in range(0, offsets[-1], _WINDOW_CHARS):
            stop = start + _WINDOW_CHARS
            char_groups = np.repeat(group_ids, np.diff(offsets.clip(start, stop)))
            new_keys, counts = value_counts(
                _ngram_keys(
                    digit_lookup[code_points[start : stop + 2]], char_groups, base
                )
            )
            if start:
                new_keys, inverse = np.unique(
                    np.r_[keys, new_keys], return_inverse=True
                )
                counts = np.bincount(inverse, np.r_[self.counts, counts]).astype(
                    np.int64
                )
            keys, self.counts = new_keys, counts
        self.groups, self._numbers = np.divmod(keys, base**3)

    def grams(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the packed n-grams at the given indices."""
        digits = np.unravel_index(self._numbers[indices], (len(self._alphabet),) * 3)
        return sum(
            self._alphabet[d] << shift for d, shift in zip(digits, _SHIFTS, strict=True)
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for row_slice in balanced_slices(batch["text"], _SLICE_BYTES):
            ngram_counts = _NgramCounts(
                batch["text"][row_slice], languages.indices[row_slice].to_numpy()
            )
            columns = (
                languages.dictionary.take(ngram_counts.groups),
                ngram_counts.grams(),
                ngram_counts.counts,
            )
            yield pa.record_batch(list(columns), names=["lang", "gram", "count"])


def learn_profiles(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    profile_size: int = PROFILE_SIZE,
) -> Profiles:
    """Build an n-gram profile for each language from all texts with a non-null language.

    Frequency ties are broken by shorter n-gram first, then by lower code points.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labelled_df = docs.filter(F.isnotnull(language_column)).select(
        sanitize_text(language_column).alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    profile_rows = (
        labelled_df.mapInArrow(_count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= profile_size)
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"])
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} different values"
        )
    return {
        language: list(map(_unpack_ngram, ngrams))
        for language, ngrams in sorted(profile_rows)
    }


def _build_text_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, packed n-gram and rank of each text's top ``size`` n-grams."""
    ngram_counts = _NgramCounts(texts, np.arange(len(texts)))
    indices = np.arange(len(ngram_counts.counts))
    max_count = ngram_counts.counts.max(initial=0)
    sort_keys = np.sort(
        (ngram_counts.groups * max_count + max_count - ngram_counts.counts)
        * len(indices)
        + indices
    )
    ranks = (
        indices
        - lengths_to_offsets(np.bincount(ngram_counts.groups))[ngram_counts.groups]
    )
    top_mask = ranks < size
    return (
        ngram_counts.groups[top_mask],
        ngram_counts.grams(sort_keys[top_mask] % max(len(indices), 1)),
        ranks[top_mask],
    )


def _predict_languages(
    profiles: Mapping[str, np.ndarray], texts: pa.Array
) -> tuple[list[str], np.ndarray]:
    size = max(map(len, profiles.values()))
    text_indices, ngrams, ranks = _build_text_profiles(texts, size)
    ngrams = pa.array(ngrams).dictionary_encode()
    max_distance = size * np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    scores = []
    for profile in profiles.values():
        profile_ranks = (
            pc.index_in(ngrams.dictionary, pa.array(profile))
            .fill_null(2 * size)
            .to_numpy()
        )
        rank_distances = np.minimum(
            np.abs(profile_ranks[ngrams.indices.to_numpy()] - ranks), size
        )
        scores.append(
            1 - np.bincount(text_indices, rank_distances, len(texts)) / max_distance
        )
    has_letter = [any(map(str.isalpha, text)) for text in texts.to_pylist()]
    predictions = np.array(list(profiles), object)[np.argmax(scores, axis=0)]
    return (
        np.where(has_letter, predictions, UNDETERMINED),
        np.max(scores, axis=0) * has_letter,
    )


def identify_language(
    docs: DataFrame, profiles: Profiles, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``score`` from 0 to 1 to ``docs``.

    The score is one minus the out-of-place distance divided by its maximum possible value. Ties go
    to the language that sorts first. Texts that are null or contain no letters get ``und`` and 0,
    as do all texts when there are no profiles.
    """
    packed_profiles = {
        language: np.array([_pack_ngram(ngram) for ngram in ngrams])
        for language, ngrams in sorted(profiles.items())
        if ngrams
    }
    if not packed_profiles:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    output_schema = "lang_pred string, score double"
    return with_kernel_columns(
        docs,
        [sanitize_text(text_column)],
        output_schema,
        lambda: partial(_predict_languages, packed_profiles),
        _SLICE_BYTES,
    )
