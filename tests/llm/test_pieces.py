"""Piece IDs and decoded texts match the SentencePiece library's output."""

import random
import struct

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farecraft.llm.piece_model import read_piece_model
from farecraft.llm.pieces import decode_pieces, encode_pieces
from farecraft.llm.queries import PIECE_MODEL
from farecraft.llm.texts import get_tokenizer_path
from farecraft.llm.viterbi import Segmenter
from farecraft.runtime import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    deterministic_settings,
)


@pytest.fixture(scope="module")
def model():
    return read_piece_model(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.file)


@pytest.fixture(scope="module")
def segmenter(model):
    return Segmenter(model)


def write_unigram_model(output_dir, scores: dict[str, float]) -> str:
    """Write a synthetic unigram model without byte fallback and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [encode_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    path = output_dir / "made_up.model"
    path.write_bytes(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(2, b"\x18\x01")
    )
    return str(path)


@pytest.mark.parametrize("trie_bytes", [5000, 16 << 20])
def test_bpe_encoding_matches_library_and_reports_round_trip(
    spark, model, library, trie_bytes
):
    rng = random.Random(2)
    surface_forms = [piece.replace("▁", " ") for piece in model.pieces]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(surface_forms, k=12)) for _ in range(3000)),
    ]
    encoded_df = encode_pieces(documents(spark, texts), model, trie_bytes=trie_bytes)
    columns = "piece_ids", "n_pieces", "round_trip", "decoded"
    for text, row in zip(
        texts, collect_sorted(decode_pieces(encoded_df, model), *columns), strict=True
    ):
        ids = library.encode(text := text or "")
        assert row == (ids, len(ids), "▁" not in text, text.replace("▁", " "))


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 40), st.text("aeinst.-=é😀\n", max_size=30))))
def test_segmenter_handles_shared_prefixes_and_tied_merges(segmenter, library, words):
    texts = sorted(
        " " * n_spaces + word for n_spaces, word in words if n_spaces or word
    )
    normalized = ["▁" + text.replace(" ", "▁") for text in texts]
    assert list(segmenter.segment(normalized)) == [
        library.encode(text) for text in texts
    ]


def test_each_trie_node_is_computed_once(model):
    segmenter, visited_nodes = Segmenter(model), []
    original_extend = segmenter._extend

    def record_and_extend(word, end, path):
        visited_nodes.append(word[:end])
        return original_extend(word, end, path)

    segmenter._extend = record_and_extend
    words = sorted(["▁inter", "▁intern", "▁internal", "▁into", "▁out"])
    list(segmenter.segment(words))
    assert visited_nodes == sorted(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


def test_unigram_segmentation_matches_library(spark, tmp_path):
    rng = random.Random(3)
    multichar_pieces = (
        rng.choice("▁abc") + "".join(rng.choices("abc", k=n % 3 + 1)) for n in range(60)
    )
    path = write_unigram_model(
        tmp_path, {p: -rng.randrange(8, 80) / 8 for p in [*"▁abc", *multichar_pieces]}
    )
    texts = ["".join(rng.choices("aaabbbccc  ?", k=40)) for _ in range(500)]
    model = read_piece_model(path)
    library = SentencePieceProcessor(model_file=path)
    decoded_df = decode_pieces(encode_pieces(documents(spark, texts), model), model)
    ids = library.encode(texts)
    assert collect_sorted(decoded_df, "piece_ids", "decoded") == list(
        zip(ids, library.decode(ids))
    )


def test_rejects_model_with_pieces_spanning_words(tmp_path):
    with pytest.raises(ValueError, match="one marked word"):
        read_piece_model(write_unigram_model(tmp_path, {"a": -1, "a▁a": -1}))


def test_decodes_arbitrary_and_invalid_ids(spark, model, library):
    rng = random.Random(4)
    candidate_ids = [0, 1, 2, 35, 68, 131, 198, 230, 259, 264, 28705, 31999]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(1, 6)) for _ in range(2000)]
    rows = [*id_lists, [], None, [None, -1, 32_000]]
    df = create_small_dataframe(
        spark, enumerate(rows), "doc_id long, piece_ids array<int>"
    )
    expected = [*library.decode(id_lists), "", "", library.decode([0, 0, 0])]
    assert collect_sorted(decode_pieces(df, model), "decoded") == expected
