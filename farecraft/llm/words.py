"""Split texts into dictionary-encoded words so each distinct word is processed once per slice."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farecraft.llm.arrays import to_numpy, lengths_to_offsets, lengths_to_run_ids

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
# The same rule for UTF-8 bytes: lowercase word bytes and map all other bytes to a space.
_NORMALIZATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, flattened in order as indices into a shared vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.owners, token_values, len(self.counts))

    def mean(self, token_values: np.ndarray) -> np.ndarray:
        """Average per-token values for each text, returning 0 for texts with no tokens."""
        return self.total(token_values) / np.maximum(self.counts, 1)

    def spread(self, vocab_values: pa.Array) -> np.ndarray:
        """Expand one value per vocabulary entry into one value per token, in token order."""
        return to_numpy(vocab_values)[self.ids]


def split_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    row_ids = lengths_to_run_ids(pc.list_value_length(token_lists).to_numpy())
    is_nonempty = ids != pc.index(encoded.dictionary, "").as_py()
    ids = ids[is_nonempty]
    row_ids = row_ids[is_nonempty]
    return TokenizedTexts(
        encoded.dictionary, ids, row_ids, np.bincount(row_ids, minlength=len(texts))
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into ``WORD`` matches, lowercasing ASCII letters only."""
    normalized = b"".join(texts.cast(pa.binary()).to_pylist()).translate(
        _NORMALIZATION_TABLE
    )
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy()).astype(np.int32)
    return split_on_whitespace(
        pa.StringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(normalized)
        )
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))
