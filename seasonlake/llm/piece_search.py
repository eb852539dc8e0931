"""A backtracking encoder that produces the same pieces as BPE merging.

BPE can be validated locally: a sequence of pieces is the encoding of its text if and only if each
adjacent pair is the encoding of its own concatenation. The search therefore tries the longest
piece at each position, accepts it if it is compatible with the previous piece, and otherwise
tries shorter ones or backtracks. Dead-end positions are marked in a bitfield and never revisited,
which keeps the search linear in the length of the text.
"""

from collections.abc import Mapping, Sequence
from functools import lru_cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np

from seasonlake.llm.arrays import lengths_to_offsets

NO_PIECE = -1
_NO_MERGE = float("-inf")
_CACHED_PAIRS = 1 << 18
# Maximum span length, in characters, for the vectorised search. Longer spans would be stragglers.
_LONGEST_IN_STEP = 128


class BpeEncoder:
    """A BPE encoder over ``pieces``, ordered by id. Only pieces in ``scores`` can be merged."""

    def __init__(self, pieces: Sequence[str], scores: Mapping[str, float]):
        self._pieces, self._scores = pieces, scores
        self.ids = {
            p: i for i, p in enumerate(pieces) if p in scores and self._merge(p) == [p]
        }
        self._lengths = np.array([len(piece) for piece in pieces], np.int32)
        self._shorter = np.full(len(pieces), NO_PIECE, np.int32)
        self._is_compatible = lru_cache(_CACHED_PAIRS)(self._merges_back)
        # Match reversed pieces against reversed text so matches are reported by start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, piece_id in self.ids.items():
            self._automaton.add_word(piece[::-1], piece_id)
            prefixes = (piece[:end] for end in range(len(piece) - 1, 0, -1))
            self._shorter[piece_id] = next(
                (self.ids[p] for p in prefixes if p in self.ids), NO_PIECE
            )
        self._automaton.make_automaton()

    def longest_matches(self, text: str) -> np.ndarray:
        """Return the id of the longest piece starting at each character, or ``NO_PIECE``."""
        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(text[::-1])), np.int32
        )
        offsets_from_end, piece_ids = matches.reshape(-1, 2).T
        # The automaton reports the longest match at each position first.
        is_first = np.diff(offsets_from_end, prepend=np.int32(-1)) != 0
        longest = np.full(len(text), NO_PIECE, np.int32)
        longest[~offsets_from_end[is_first]] = piece_ids[is_first]
        return longest

    def choose(self, longest: np.ndarray) -> np.ndarray:
        """Return the id of the piece starting at each character in the encoding, or ``NO_PIECE``.

        Unmatched characters split the text into independent spans. The text must end with one.
        """
        spans = np.flatnonzero(np.diff(longest != NO_PIECE, prepend=False)).reshape(
            -1, 2
        )
        is_short = spans[:, 1] - spans[:, 0] <= _LONGEST_IN_STEP
        chosen = self._backtrack_in_step(longest, spans[is_short, 0])
        for start, stop in spans[~is_short]:
            ids = self._backtrack(memoryview(longest[start:stop]))
            chosen[start + lengths_to_offsets(self._lengths[ids])[:-1]] = ids
        return chosen

    def _backtrack(self, longest: Sequence[int]) -> list[int]:
        """Encode one span of text, given the longest matching piece at each position."""
        lengths = memoryview(self._lengths)
        longest_prefix = memoryview(self._shorter)
        span_len, vocab_size = len(longest), len(lengths)
        dead_ends = bytearray(span_len // 8 + 1)
        ids, pos, piece_id = [], 0, longest[0]
        while True:
            end = pos + lengths[piece_id]
            is_viable = not dead_ends[end >> 3] >> (end & 7) & 1
            if is_viable and (
                not ids or self._is_compatible(ids[-1] * vocab_size + piece_id)
            ):
                ids.append(piece_id)
                if end == span_len:
                    return ids
                pos, piece_id = end, longest[end]
                continue
            while (piece_id := longest_prefix[piece_id]) == NO_PIECE:
                dead_ends[pos >> 3] |= 1 << (pos & 7)
                piece_id = ids.pop()
                pos -= lengths[piece_id]

    def _backtrack_in_step(self, longest: np.ndarray, pos: np.ndarray) -> np.ndarray:
        """Run a vectorised search over the spans starting at ``pos``, one candidate each per step."""
        starting_at, ending_at = np.full((2, len(longest)), NO_PIECE, np.int32)
        dead_ends = np.zeros(len(longest) // 8 + 1, np.uint8)
        piece_ids = longest[pos]
        while len(pos):
            end = pos + self._lengths[piece_ids]
            is_valid = dead_ends[end >> 3] >> (end & 7) & 1 == 0
            has_prev = is_valid & (ending_at[pos] != NO_PIECE)
            pair_keys = (
                ending_at[pos[has_prev]].astype(np.int64) * len(self._pieces)
                + piece_ids[has_prev]
            )
            is_valid[has_prev] = np.fromiter(
                map(self._is_compatible, pair_keys.tolist()), bool
            )
            starting_at[pos[is_valid]] = ending_at[end[is_valid]] = piece_ids[is_valid]
            is_active = ~is_valid | (longest[end] != NO_PIECE)
            pos = np.where(is_valid, end, pos)[is_active]
            piece_ids = np.where(is_valid, longest[end], self._shorter[piece_ids])[
                is_active
            ]
            while len(stuck := np.flatnonzero(piece_ids == NO_PIECE)):
                np.bitwise_or.at(
                    dead_ends, pos[stuck] >> 3, (1 << (pos[stuck] & 7)).astype(np.uint8)
                )
                prev_ids = ending_at[pos[stuck]]
                pos[stuck] -= self._lengths[prev_ids]
                starting_at[pos[stuck]], piece_ids[stuck] = (
                    NO_PIECE,
                    self._shorter[prev_ids],
                )
        return starting_at

    def _merge(self, text: str) -> list[str]:
        """Merge the highest-scoring adjacent pair, leftmost on ties, until no merge applies."""
        parts, get_score = list(text), self._scores.get
        while len(parts) > 1:
            scores = [
                get_score(left + right, _NO_MERGE) for left, right in pairwise(parts)
            ]
            if (best := max(scores)) == _NO_MERGE:
                break
            pos = scores.index(best)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def _merges_back(self, pair_key: int) -> bool:
        """Check whether the two pieces packed in ``pair_key`` re-encode to the same pair."""
        left, right = (
            self._pieces[piece_id] for piece_id in divmod(pair_key, len(self._pieces))
        )
        return self._merge(left + right) == [left, right]
