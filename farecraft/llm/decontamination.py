"""Find benchmark passages in a training corpus, with one FM-index per shard of the corpus.

The corpus is never shuffled. Each task indexes its texts shard by shard, backward-searches every
benchmark window, locates the occurrences and merges them into spans to remove. The benchmark is
broadcast; if it exceeds the size limit, it is partitioned, with one corpus scan per partition.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farecraft.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    value_counts,
)
from farecraft.llm.fm_index import FMIndex
from farecraft.llm.texts import with_kernel_columns, sanitize_text
from farecraft.llm.words import WORD, TokenizedTexts, split_words
from farecraft.runtime import stored

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
MAX_BENCHMARK_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Sentinel appended to each text in a shard to prevent matches across text boundaries.
_END_OF_TEXT_ID = 1
_FIRST_WORD_ID = 2


class _BenchmarkWindows(NamedTuple):
    """Benchmark windows, stored as slices of the concatenated word ids of all items."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str]


def _build_windows(items: pa.Table, window_words: int) -> _BenchmarkWindows:
    words = split_words(items["text"].combine_chunks())
    window_counts = np.maximum(words.counts - window_words + 1, words.counts > 0)
    starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], window_counts)
    lengths = np.repeat(np.minimum(words.counts, window_words), window_counts)
    int32_arrays = (
        values.astype(np.int32)
        for values in (starts, lengths, lengths_to_run_ids(window_counts))
    )
    return _BenchmarkWindows(
        words.vocabulary, words.ids, *int32_arrays, items["item_id"].to_pylist()
    )


def _find_matches(
    words: TokenizedTexts, windows: _BenchmarkWindows
) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Return a shard's per-word hit mask and the matched item ids for each text with a hit."""
    offsets = lengths_to_offsets(words.counts)
    index = FMIndex(np.insert(words.ids + _FIRST_WORD_ID, offsets[1:], _END_OF_TEXT_ID))
    vocab_to_symbol = pc.add(
        pc.index_in(windows.vocabulary, words.vocabulary), _FIRST_WORD_ID
    )
    symbols = vocab_to_symbol.fill_null(0).to_numpy()[windows.words]
    start_rows, counts = index.search(symbols, windows.starts, windows.lengths)

    # Deduplicate identical windows so that each phrase is located only once.
    phrases = defaultdict(set)
    for w in np.flatnonzero(counts):
        phrases[start_rows[w], counts[w], windows.lengths[w]].add(
            windows.item_ids[windows.items[w]]
        )
    start_rows, counts, lengths = np.array(list(phrases), np.int64).reshape(-1, 3).T
    positions = index.locate(concat_ranges(start_rows, counts))
    phrase_ids = lengths_to_run_ids(counts)
    text_indices = (
        np.searchsorted(offsets + np.arange(len(offsets)), positions, side="right") - 1
    )

    hit_mask = np.zeros(len(words.ids), bool)
    hit_mask[concat_ranges(positions - text_indices, lengths[phrase_ids])] = True
    items_by_phrase = list(phrases.values())
    items_by_text = defaultdict(set)
    for pair_key in value_counts(text_indices * len(items_by_phrase) + phrase_ids)[
        0
    ].tolist():
        items_by_text[pair_key // len(items_by_phrase)] |= items_by_phrase[
            pair_key % len(items_by_phrase)
        ]
    return hit_mask, items_by_text


def _merge_spans(
    text: str, hit_mask: np.ndarray, prev_spans: list[dict]
) -> tuple[int, list[tuple]]:
    """Merge new hits with previous spans, returning the hit word count and the maximal spans."""
    starts, ends = np.array([word.span() for word in WORD.finditer(text)]).T
    for span in prev_spans:
        hit_mask[slice(*np.searchsorted(starts, (span["start"], span["end"])))] = True
    boundaries = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
    spans = zip(
        starts[boundaries[::2]].tolist(),
        ends[boundaries[1::2] - 1].tolist(),
        strict=True,
    )
    return int(hit_mask.sum()), list(spans)


def _search_shard(
    windows: _BenchmarkWindows, texts: pa.Array, item_ids: pa.Array, spans: pa.Array
) -> tuple:
    """Search a shard and merge the matches with those from previous benchmark partitions."""
    words = split_words(texts)
    hit_mask, items_by_text = _find_matches(words, windows)
    offsets = lengths_to_offsets(words.counts)
    n_hit = [0] * len(texts)
    item_ids = item_ids.to_pylist()
    spans = spans.to_pylist()
    for row, prev_spans in enumerate(spans):
        if prev_spans or row in items_by_text:
            row_mask = hit_mask[offsets[row] : offsets[row + 1]]
            n_hit[row], spans[row] = _merge_spans(
                texts[row].as_py(), row_mask, prev_spans
            )
            item_ids[row] = sorted(items_by_text[row].union(item_ids[row]))
    return words.counts, n_hit, item_ids, spans


def _make_search_kernel(part: Broadcast) -> partial:
    return partial(_search_shard, _BenchmarkWindows(*part.value))


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more hash partitions of up to roughly ``max_bytes``."""
    items = benchmark.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text("text").alias("text")
    )
    items = items.distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / max_bytes)
    for part in range(num_parts):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts)) == part
        ).toArrow()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Add the ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns to ``docs``.

    ``benchmark`` must have ``item_id`` and ``text``. Text is split into words on ASCII punctuation,
    whitespace and control characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or an entire shorter item; an item without words has none. A word
    counts as a hit if it falls within a matched window.

    ``spans`` are the maximal runs of hit words, as zero-based, end-exclusive code point offsets.
    ``item_ids`` are sorted distinct strings, with null ids mapped to the empty string. A text
    without words, or an empty benchmark, produces no hits. Every shard is searched for every
    window, so increase ``shard_bytes`` and the session's Arrow batch size as the benchmark grows.
    A task needs about 25 times ``shard_bytes`` in memory.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    output_schema = (
        f"n_words long, n_hit long, item_ids array<string>, spans {_SPANS_TYPE}"
    )
    prev_matches = [F.array().cast("array<string>"), F.array().cast(_SPANS_TYPE)]
    broadcast_windows = None
    for items in _partition_benchmark(benchmark, max_benchmark_bytes):
        if broadcast_windows is not None:
            docs = stored(docs)
            prev_matches = [F.col("item_ids"), F.col("spans")]
            broadcast_windows.unpersist()
        broadcast_windows = docs.sparkSession.sparkContext.broadcast(
            tuple(_build_windows(items, window_words))
        )
        inputs = [sanitize_text(text_column), *prev_matches]
        docs = with_kernel_columns(
            docs,
            inputs,
            output_schema,
            partial(_make_search_kernel, broadcast_windows),
            shard_bytes,
        )
    return docs


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, text_column: str, **options
) -> DataFrame:
    """Find contamination, nesting the input columns in a ``row`` struct to avoid name collisions."""
    nested_docs = docs.select(
        F.struct("*").alias("row"), sanitize_text(text_column).alias("text")
    )
    return find_contamination(nested_docs, benchmark, **options)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return the rows with no hits, unchanged. ``options`` are passed to ``find_contamination``."""
    annotated = _with_contamination(docs, benchmark, text_column, **options)
    return annotated.filter("n_hit = 0").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Return all rows with contaminated spans removed. Clean and null texts are unchanged."""
    clean_segments = F.zip_with(
        F.array_prepend(F.col("spans.end"), 0),
        F.array_append(F.col("spans.start"), F.length("text")),
        lambda start, end: F.substring("text", start + 1, end - start),
    )
    cleaned_row = F.col("row").withField(text_column, F.array_join(clean_segments, ""))
    annotated = _with_contamination(docs, benchmark, text_column, **options)
    row = F.when(F.col("n_hit") > 0, cleaned_row).otherwise(F.col("row"))
    return annotated.select(row.alias("row")).select("row.*")
