"""Segment a batch of words with a single Viterbi pass over their prefix trie.

Iterating over sorted words is a depth-first traversal of their trie. The forward state of a prefix
is independent of its suffix, so the traversal stores one state per node on the current path and
computes states only beyond the prefix shared with the previous word.

For a unigram model, the state is the maximum sum of piece scores. BPE scores are merge ranks, so
maximizing their sum does not reproduce BPE. However, a piece sequence is the BPE encoding if and
only if every adjacent pair is unchanged when re-encoded in isolation (Berglund and van der Merwe,
2023). Allowing only those transitions leaves one path to each node, matching the library's output.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

from farecraft.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

MAX_CACHED_TRANSITIONS = 300_000
# Subtracted from the lowest unigram piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
# Sentinel ID for a string that is a prefix of a piece but not itself a piece.
_PARTIAL = -1

# A prefix's forward score, its last piece ID, that piece's start offset, and the earliest offset
# from which a piece could still extend beyond the prefix.
State = tuple[float, int, int, int]


class Segmenter:
    """Segments words, including their boundary markers, into a model's piece IDs."""

    def __init__(self, model: PieceModel) -> None:
        self._pieces = model.pieces
        self._scores = model.scores
        self._ids = model.ids_of(NORMAL)
        self._unknown = model.types.index(UNKNOWN)
        self._unknown_score = (
            min(self._scores[i] for i in self._ids.values()) - _UNKNOWN_PENALTY
        )
        self._byte_ids = [
            piece_id for _, piece_id in sorted(model.ids_of(BYTE).items())
        ]
        prefixes = (piece[:end] for piece in self._ids for end in range(1, len(piece)))
        self._beginnings = dict.fromkeys(prefixes, _PARTIAL) | self._ids
        self._transitions: dict[int, bool] = {}
        self._extend = self._extend_bpe if model.is_bpe else self._extend_unigram

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[int]]:
        """Yield each word's piece IDs. Sorting the input is optional but maximizes prefix reuse."""
        path: list[State] = [(0.0, self._unknown, 0, 0)]
        prev_word, extend = "", self._extend
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            for end in range(prefix_len + 1, len(word) + 1):
                path.append(extend(word, end, path))
            yield self._trace_back(word, path)
            prev_word = word

    def _extend_unigram(self, word: str, end: int, path: list[State]) -> State:
        min_start = path[-1][3]
        while min_start < end - 1 and word[min_start:end] not in self._beginnings:
            min_start += 1
        best_state = -math.inf, self._unknown, end - 1, min_start
        for start in range(min_start, end):
            piece_id = self._ids.get(word[start:end], self._unknown)
            if piece_id != self._unknown or start == end - 1:
                score = (
                    self._unknown_score
                    if piece_id == self._unknown
                    else self._scores[piece_id]
                )
                if path[start][0] + score > best_state[0]:
                    best_state = path[start][0] + score, piece_id, start, min_start
        return best_state

    def _extend_bpe(self, word: str, end: int, path: list[State]) -> State:
        start = min_start = path[-1][3]
        while start < end - 1:
            piece_id = self._beginnings.get(word[start:end])
            if piece_id is None:
                min_start += start == min_start
            elif piece_id != _PARTIAL:
                prev_id = path[start][1]
                allowed = self._transitions.get(prev_id * len(self._pieces) + piece_id)
                if allowed or (
                    allowed is None and self._try_transition(prev_id, piece_id)
                ):
                    return 0.0, piece_id, start, min_start
            start += 1
        # A valid path always exists, so the last piece must be the final character alone.
        return 0.0, self._ids.get(word[start], self._unknown), start, min_start

    def _try_transition(self, prev_id: int, piece_id: int) -> bool:
        """Check and cache whether BPE preserves a pair. The unknown ID also marks a word start."""
        pair = [self._pieces[i] for i in (prev_id, piece_id) if i != self._unknown]
        if len(self._transitions) >= MAX_CACHED_TRANSITIONS:
            self._transitions.clear()
        allowed = self._merged("".join(pair)) == pair
        self._transitions[prev_id * len(self._pieces) + piece_id] = allowed
        return allowed

    def _rank(self, text: str) -> float:
        return self._scores[self._ids[text]] if text in self._ids else -math.inf

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        symbols = list(text)
        ranks = [self._rank(left + right) for left, right in pairwise(symbols)]
        while ranks and (best_rank := max(ranks)) > -math.inf:
            index = ranks.index(best_rank)
            symbols[index] += symbols.pop(index + 1)
            del ranks[index]
            if index > 0:
                ranks[index - 1] = self._rank(symbols[index - 1] + symbols[index])
            if index < len(ranks):
                ranks[index] = self._rank(symbols[index] + symbols[index + 1])
        return symbols

    def _trace_back(self, word: str, path: list[State]) -> list[int]:
        ids, offset = [], len(word)
        while offset:
            _, piece_id, offset, _ = path[offset]
            if piece_id == self._unknown and self._byte_ids:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[offset].encode())
                )
            elif piece_id != self._unknown or ids[-1:] != [piece_id]:
                ids.append(piece_id)
        ids.reverse()
        return ids
