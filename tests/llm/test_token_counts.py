"""Test that token counts for chunked texts match the tokenizer libraries' full-text counts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farecraft.llm import token_counts
from farecraft.llm.texts import get_tokenizer_path
from farecraft.llm.token_counts import count_tokens, build_safe_boundary_pattern
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, collect_sorted

FRAGMENTS = [*" \n\t\r\x1c\x85  　̸́.,;:!?/+=\"'|<▁。，Σİé你ん😀1", "  "]
FRAGMENTS += [" ", " ", "the", "The", "'s", "'ll", "2023"]
FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<s>"]


def make_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def reference_token_counts(path: str, texts: list[str]) -> list[int]:
    if path.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    return list(
        map(
            len, Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
        )
    )


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, name, monkeypatch):
    monkeypatch.setattr(token_counts, "MEMO_BYTES", 10_000)
    path = get_tokenizer_path(name)
    texts = [*EDGE_CASE_TEXTS, *make_random_texts(20_000)]
    actual = collect_sorted(
        count_tokens(documents(spark, texts), path), "n_bytes", "n_tokens"
    )
    full_texts = [text or "" for text in texts]
    assert actual == list(
        zip(
            (len(text.encode()) for text in full_texts),
            reference_token_counts(path, full_texts),
        )
    )


def test_ignores_tokenizer_truncation_and_padding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=3)
    tokenizer.save(path := str(tmp_path / "limited.json"))
    assert collect_sorted(
        count_tokens(documents(spark, ["a", "1234567"]), path), "n_tokens"
    ) == [1, 7]


def test_does_not_split_when_tokens_cross_every_boundary():
    def count_three_char_tokens(texts):
        return [-(-len(text) // 3) for text in texts]

    assert build_safe_boundary_pattern(count_three_char_tokens, []).split("a b, c") == [
        "a b, c"
    ]


def test_rejects_unsupported_tokenizer_format(spark):
    with pytest.raises(ValueError, match="tiktoken"):
        count_tokens(documents(spark, []), get_tokenizer_path("byte_bpe_50k.tiktoken"))
