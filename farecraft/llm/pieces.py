"""Encode texts as SentencePiece ids and decode them, without a shuffle.

Each task splits a slice of its texts into words, segments the distinct words with a
shared-prefix Viterbi pass, and gathers their ids back into text order. The SentencePiece library
is only used to apply the model's normalization rules.
"""

import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from farecraft.llm.arrays import to_list_array, lengths_to_offsets
from farecraft.llm.piece_model import (
    BYTE,
    CONTROL,
    WORD_BOUNDARY_MARKER,
    NORMAL,
    UNKNOWN,
    PieceModel,
)
from farecraft.llm.texts import SLICE_BYTES, with_kernel_columns, sanitize_text
from farecraft.llm.viterbi import Segmenter

# A task's cache of segmented words is cleared once it exceeds this size.
MEMO_BYTES = 16 << 20

_UNKNOWN_SURFACE = " ⁇ "
_INVALID_BYTE = re.compile("[\udc80-\udcff]")
# Control pieces emit no text but end a byte sequence, so use an invalid UTF-8 byte as a sentinel.
_CONTROL_BYTE = b"\xfe"


def _surface_bytes(piece: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(piece[1:-1], 16)]).replace(_CONTROL_BYTE, b"\xff")
    if kind == CONTROL:
        return _CONTROL_BYTE
    return (
        _UNKNOWN_SURFACE
        if kind == UNKNOWN
        else piece.replace(WORD_BOUNDARY_MARKER, " ")
    ).encode()


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, emitting one replacement character for each invalid byte."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        parts = (
            part.decode(errors="surrogateescape") for part in data.split(_CONTROL_BYTE)
        )
        return _INVALID_BYTE.sub("\N{REPLACEMENT CHARACTER}", "".join(parts))


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._surfaces = pa.array(
            map(_surface_bytes, model.pieces, model.types), pa.binary()
        )
        self._unknown = model.types.index(UNKNOWN)

    def _starts_with_mark(self, ids: np.ndarray) -> bool:
        types = self._model.types
        first_id = next((i for i in ids if types[i] != CONTROL), self._unknown)
        return types[first_id] == NORMAL and self._model.pieces[first_id].startswith(
            WORD_BOUNDARY_MARKER
        )

    def __call__(self, id_lists: pa.Array) -> list[list[str]]:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        lengths = pc.list_value_length(id_lists).to_numpy()
        joined = pc.binary_join(
            to_list_array(lengths, self._surfaces.take(ids)), b""
        ).to_pylist()
        rows = zip(joined, np.split(ids, np.cumsum(lengths)[:-1]), strict=True)
        strip_prefix = self._model.drops_first_mark
        return [
            [
                _decode_utf8(data)[strip_prefix and self._starts_with_mark(piece_ids) :]
                for data, piece_ids in rows
            ]
        ]


def _build_boundary_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of byte pairs that are safe to split because no piece contains them.

    Splits occur before each word boundary marker and usually around punctuation. The marker is
    treated as a space.
    """
    pieces = [
        piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
        for piece in model.ids_of(NORMAL)
    ]
    can_start_word = np.arange(256) & 0xC0 != 0x80
    if BYTE not in model.types:
        # A run of unknown characters is one piece, so only a known character may start a word.
        can_start_word = np.isin(
            np.arange(256), [piece[0] for piece in pieces if len(piece) == 1]
        )
    is_boundary = np.tile(can_start_word, (256, 1))
    joined = np.frombuffer(b"\xff".join(pieces), np.uint8)
    is_boundary[joined[:-1], joined[1:]] = False
    return is_boundary


class _Encoder:
    """Per-task encoder that caches the piece ids of previously segmented words."""

    def __init__(self, model: PieceModel) -> None:
        self._normalize = SentencePieceProcessor(model_proto=model.file).normalize
        self._cuts = _build_boundary_table(model)
        self._segmenter = Segmenter(model)
        self._decode = _Decoder(model)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _words_of(self, texts: pa.Array) -> pa.ListArray:
        """Normalize each text and split it into words, replacing boundary markers with spaces."""
        normalized = [
            self._normalize(text).replace(WORD_BOUNDARY_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_starts = lengths_to_offsets(np.array(list(map(len, normalized))))
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._cuts[data[:-1], data[1:]]
        is_start[text_starts] = True
        word_starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, *map(pa.py_buffer, (word_starts, data))
        )
        return to_list_array(np.diff(np.searchsorted(word_starts, text_starts)), words)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids for an array of distinct words, segmenting only cache misses."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._words, self._ids = self._words[:0], self._ids[:0]
        # Probe the input words with the cached ones, so the hash table is only as big as the slice.
        matches = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._segmented(new_words)])
        return self._ids.take(cache_indices)

    def _segmented(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words)
        sorted_words = pc.replace_substring(
            words.take(order), " ", WORD_BOUNDARY_MARKER
        )
        ids, lengths = array("i"), array("i")
        for piece_ids in self._segmenter.segment(sorted_words.to_pylist()):
            ids.extend(piece_ids)
            lengths.append(len(piece_ids))
        return to_list_array(np.asarray(lengths), np.asarray(ids)).take(
            pc.sort_indices(order)
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        words = self._words_of(texts)
        encoded_words = words.values.dictionary_encode()
        ids_by_word = self._ids_of(encoded_words.dictionary).take(encoded_words.indices)
        ids = pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.offsets), ids_by_word.values
        )
        decoded = pa.array(*self._decode(ids), texts.type)
        return ids, pc.list_value_length(ids), pc.equal(decoded, texts)


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    trie_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``round_trip`` columns to ``docs``.

    No BOS or EOS ids are added, so a null or empty text has no ids. Every row is also decoded,
    and ``round_trip`` indicates whether the result matches the input. It is false if the model
    normalizes or cannot represent a character, or the text contains the boundary marker U+2581.
    """
    output_schema = "piece_ids array<int>, n_pieces long, round_trip boolean"
    return with_kernel_columns(
        docs,
        [sanitize_text(text_column)],
        output_schema,
        lambda: _Encoder(model),
        trie_bytes,
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "piece_ids"
) -> DataFrame:
    """Add a ``decoded`` text column to ``df``. A null or empty id list decodes to an empty string.

    Control ids emit no text, and null or out-of-vocabulary ids are decoded as unknown.
    """
    ids = F.coalesce(F.col(ids_column), F.array().cast("array<int>"))
    return with_kernel_columns(df, [ids], "decoded string", lambda: _Decoder(model))
