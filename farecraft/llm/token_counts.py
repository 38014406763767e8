"""Count tokens per document, exactly matching the tokenizer library's own counts.

Texts are split into chunks at boundaries that no token crosses, so encoder memory does not grow
with text length. Each task caches token counts to avoid re-encoding repeated chunks. Uncached
chunks are encoded in batches of similar byte size, and only their token counts are retained.
"""

import os
import re
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farecraft.llm.texts import with_kernel_columns, balanced_slices, sanitize_text

BATCH_BYTES = 256 << 10
# A task clears its token count cache once the estimated size exceeds this limit.
MEMO_BYTES = 128 << 20
_MEMO_ENTRY_BYTES = 100

# Whitespace split patterns for tokenizers that, respectively: drop whitespace, attach whitespace
# to the next word, attach only spaces to the next word, or prepend a space to every input.
_SPACE_BOUNDARIES = (
    r"[ \t\r\n]+",
    r"(?=[ \n])(?<=\S)",
    r"(?= )(?<=\S)",
    r" (?<=[\w!-~] )(?=[\w!-~])",
)
# Split between a word and punctuation. This also handles data blobs and scripts without spaces.
_PUNCTUATION_BOUNDARY = r'(?=[,.;:!?/+="。，、])(?<=[0-9A-Za-zà-öø-ÿぁ-ゖ一-龥])'
_BOUNDARY_PROBES = (
    "The quick brown fox, it's said, jumps of the same old dog.\nThen it rests.\n\nThe end",
    "  two  spaces,\ttabs \t and\r\n\r\n   indented lines \n",
    'x=1+22/333; y="3.14159"? a.m. e.g. www.example.com: 1,000,000! 12 345',
    "café, naïve. é ́ ΟΔΟΣ Σ  b 你好，世界。これは、ペン",
)

TokenCountFn = Callable[[list[str]], list[int]]


def _load_tokenizer(model: bytes, suffix: str) -> tuple[TokenCountFn, list[str]]:
    """Load a tokenizer and return a batch token-counting function and its special tokens."""
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=model)
        return (
            lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)],
            [],
        )
    if suffix != ".json":
        raise ValueError(f"a tokenizer file ends in .json or .model, not in {suffix!r}")
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_fn(texts: list[str]) -> list[int]:
        return [
            len(row)
            for row in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return count_fn, [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]


def build_safe_boundary_pattern(
    count_fn: TokenCountFn, special_tokens: Sequence[str]
) -> re.Pattern[str]:
    """Build a split regex from the candidate boundaries that preserve every probe's token count."""
    probes = [
        *_BOUNDARY_PROBES,
        *(f"a {token} b{token}{token}.\n" for token in special_tokens),
    ]
    expected_counts = count_fn(probes)

    def preserves_counts(boundary: str) -> bool:
        return [
            sum(count_fn(re.split(boundary, probe))) for probe in probes
        ] == expected_counts

    space_patterns = list(filter(preserves_counts, _SPACE_BOUNDARIES))[:1]
    return re.compile(
        "|".join([*space_patterns, *filter(preserves_counts, [_PUNCTUATION_BOUNDARY])])
        or "(?!)"
    )


class _TokenCounter:
    """Per-task token counter that caches the token count of each distinct chunk."""

    def __init__(
        self, count_fn: TokenCountFn, boundary: re.Pattern[str], batch_bytes: int
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._lengths = count_fn
        self._boundary = boundary
        self._batch_bytes = batch_bytes
        self._known: dict[str, int] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, list[int]]:
        if self._known_bytes > MEMO_BYTES:
            self._known, self._known_bytes = {}, 0
        chunks_per_text = [self._boundary.split(text) for text in texts.to_pylist()]
        uncached = list(
            set(chain.from_iterable(chunks_per_text)).difference(self._known)
        )
        for batch in balanced_slices(
            pa.array(uncached, pa.string()), self._batch_bytes
        ):
            self._known.update(
                zip(uncached[batch], self._lengths(uncached[batch]), strict=True)
            )
        self._known_bytes += sum(map(len, uncached)) + _MEMO_ENTRY_BYTES * len(uncached)
        get_count = self._known.__getitem__
        return pc.binary_length(texts), [
            sum(map(get_count, chunks)) for chunks in chunks_per_text
        ]


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, both 0 for null or empty text.

    ``tokenizer_path`` points to a ``tokenizers`` (.json) or SentencePiece (.model) file on the
    driver. No special tokens are added, and truncation and padding are disabled. Special tokens
    already in the text are counted according to the library's defaults.
    """
    path = Path(tokenizer_path)
    model_bytes = path.read_bytes()
    suffix = path.suffix
    boundary = build_safe_boundary_pattern(*_load_tokenizer(model_bytes, suffix))
    model_bc = docs.sparkSession.sparkContext.broadcast(model_bytes)
    return with_kernel_columns(
        docs,
        [sanitize_text(text_column)],
        "n_bytes long, n_tokens long",
        lambda: _TokenCounter(
            _load_tokenizer(model_bc.value, suffix)[0], boundary, batch_bytes
        ),
    )
