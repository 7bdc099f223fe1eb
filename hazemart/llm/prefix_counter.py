"""Dynamic programming algorithm that counts the BPE tokens of every prefix of a text.

A token sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to the same two tokens. Of the
tokens that are suffixes of a prefix, only one is therefore compatible with the last token of the preceding shorter
prefix, and the count is that shorter prefix's count plus one. The tokenizer is only called to check such pairs.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from hazemart.llm.arrays import sizes_to_offsets, make_list_array
from hazemart.llm.texts import TextBatch, concat_with_offsets, cut

# SentencePiece's whitespace marker. It is also treated as a space when it appears in the input.
_SPACE_MARK = "▁"
# Words up to this length are vectorized with NumPy. Longer words are rare and faster to process individually.
_LOCKSTEP_CHARACTERS = 256
_SAMPLE_TEXT = (
    "  Unbelievably,\tthe ﬁrst 1234 naïve  tokenizers \n\nmiscounted ① thhaaner 梦😀! "
)


class PrefixTokenCounter:
    """Prefix token counter for a SentencePiece model.

    Every token prefix is a numbered trie node. The root, node 0, also represents "no token": the start of a word,
    or a character encoded with byte fallback.
    """

    def __init__(self, model: bytes):
        self._tokenizer = tokenizer = SentencePieceProcessor(model_proto=model)
        self._ids = {
            tokenizer.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in range(tokenizer.get_piece_size())
            if not (
                tokenizer.is_byte(piece_id)
                or tokenizer.is_control(piece_id)
                or tokenizer.is_unknown(piece_id)
            )
        }
        self._line_start = tokenizer.encode("\n")
        self._strings = list(
            dict.fromkeys(
                token[:end] for token in self._ids for end in range(len(token) + 1)
            )
        )
        self._nodes = {string: node for node, string in enumerate(self._strings)}
        self._lengths = np.array([len(string) for string in self._strings])
        self._longest = np.array(
            [self._longest_suffix(string, self._ids) for string in self._strings]
        )
        self._shorter = np.array(
            [self._longest_suffix(string[1:], self._ids) for string in self._strings]
        )
        self._advance, self._follows = _MemoCache(self._next_node), _MemoCache(
            self._stay_apart
        )

    def verify(self) -> None:
        """Raise ``ValueError`` if the model violates the algorithm's assumptions."""
        crosses_boundary = any(
            "\n" in token or " " in token.lstrip(" ") for token in self._ids
        )
        has_alphabet = set("".join(self._ids)) <= self._ids.keys()
        expected = [
            len(self._tokenizer.encode(_SAMPLE_TEXT[: end + 1]))
            for end in range(len(_SAMPLE_TEXT))
        ]
        if (
            crosses_boundary
            or not has_alphabet
            or self.prefix_counts(pa.array([_SAMPLE_TEXT.encode()])).to_pylist()
            != [expected]
        ):
            raise ValueError(
                "Prefix counts need a BPE model with byte fallback that splits at spaces and keeps them."
            )

    def prefix_counts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of every non-empty prefix of each UTF-8 text.

        No token spans the start of a run of spaces or a line break, so texts are split there and each distinct word
        is processed once. A text's counts are the cumulative sum of its words' per-character count deltas.
        """
        # The tokenizer prepends a space to every text.
        padded = TextBatch(
            pc.binary_join_element_wise(
                b"", pc.replace_substring(texts, _SPACE_MARK, " "), b" "
            )
        )
        is_space = padded.data == ord(" ")
        is_newline = padded.data == ord("\n")
        word_starts = (
            np.flatnonzero(
                (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
            )
            + 1
        )
        words = cut(
            padded.raw, np.concatenate([[0], word_starts, [len(padded.raw)]])
        ).dictionary_encode()
        deltas, _ = concat_with_offsets(
            self._steps(words.dictionary).take(words.indices)
        )

        cumsum = sizes_to_offsets(np.frombuffer(deltas, np.int8))
        offsets = padded.characters_before(padded.bounds)
        counts = (
            cumsum[1:] - np.repeat(cumsum[offsets[:-1]], np.diff(offsets))
        ).astype(np.int32)
        padding_indices = np.append(offsets[:-1], offsets[1:] - 1)
        return make_list_array(
            np.delete(counts, padding_indices), offsets - 2 * np.arange(len(offsets))
        )

    def _steps(self, words: pa.Array) -> pa.Array:
        """Return each word's token count deltas, as one signed byte per character."""
        code_points = np.frombuffer(
            concat_with_offsets(words)[0].decode().encode("utf-32-le"), "<i4"
        )
        offsets = sizes_to_offsets(
            pc.utf8_length(words.cast(pa.large_string())).to_numpy()
        )
        byte_lengths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        is_long = np.diff(offsets) > _LOCKSTEP_CHARACTERS
        counts = self._count_in_lockstep(
            code_points, byte_lengths, offsets[:-1][~is_long], offsets[1:][~is_long]
        )
        for word_slice in map(slice, offsets[:-1][is_long], offsets[1:][is_long]):
            counts[word_slice] = self._count_alone(
                code_points[word_slice].tolist(), byte_lengths[word_slice].tolist()
            )
        deltas = np.diff(counts, prepend=0)
        deltas[offsets[:-1]] = counts[offsets[:-1]]
        return cut(deltas.astype(np.int8).tobytes(), offsets)

    def _count_alone(
        self, code_points: list[int], byte_lengths: list[int]
    ) -> list[int]:
        """Return the prefix token counts of one word. Candidates for the last token are tried longest first."""
        last_tokens, counts, node = [0], [0], 0
        for code_point, n_bytes in zip(code_points, byte_lengths):
            node = self._advance.one(node, code_point)
            token = self._longest.item(node)
            while (length := len(self._strings[token])) > 1 and not self._follows.one(
                last_tokens[-length], token
            ):
                token = self._shorter.item(token)
            counts.append(counts[-length] + 1 if token else counts[-1] + n_bytes)
            last_tokens.append(token)
        return counts[1:]

    def _count_in_lockstep(
        self,
        code_points: np.ndarray,
        byte_lengths: np.ndarray,
        position: np.ndarray,
        stop: np.ndarray,
    ) -> np.ndarray:
        """Vectorized ``_count_alone`` for many words. Both tables end with a sentinel entry for the empty prefix."""
        last_tokens, counts = np.zeros((2, len(code_points) + 1), np.int64)
        node, depth = np.zeros(len(position), np.int64), 0
        while len(position):
            node = self._advance.many(node, code_points[position])
            token = self._longest[node]
            pending = np.flatnonzero(self._lengths[token] > 1)
            while len(pending):
                length = self._lengths[token[pending]]
                prev_token = last_tokens[
                    np.where(length > depth, -1, position[pending] - length)
                ]
                pending = pending[self._follows.many(prev_token, token[pending]) == 0]
                token[pending] = self._shorter[token[pending]]
                pending = pending[self._lengths[token[pending]] > 1]
            length = np.maximum(self._lengths[token], 1)
            prev_count = counts[np.where(length > depth, -1, position - length)]
            last_tokens[position], counts[position] = token, prev_count + np.where(
                token, 1, byte_lengths[position]
            )
            active = position + 1 < stop
            position = position[active] + 1
            stop = stop[active]
            node = node[active]
            depth = depth + 1
        return counts[:-1]

    def _longest_suffix(self, string: str, candidates: dict[str, int]) -> int:
        while string and string not in candidates:
            string = string[1:]
        return self._nodes[string]

    def _next_node(self, node: int, code_point: int) -> int:
        return self._longest_suffix(self._strings[node] + chr(code_point), self._nodes)

    def _stay_apart(self, prev_token: int, token: int) -> bool:
        pair = [self._strings[node] for node in (prev_token, token) if node]
        return self._tokenizer.encode("\n" + "".join(pair)) == self._line_start + [
            self._ids[piece] for piece in pair
        ]


class _MemoCache:
    """Fixed-size memoization cache for a function of two integers. Arguments and results must be below 2 ** 21."""

    _BITS = 21
    _SLOTS = 2**20 - 3

    def __init__(self, func: Callable[[int, int], int]):
        self.one = lru_cache(2**18)(func)
        self._entries = np.full(self._SLOTS, -1)

    def many(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        keys = first << self._BITS | second
        slots = (first * 40503 + second) % self._SLOTS
        entries = self._entries[slots]
        misses = np.flatnonzero(entries >> self._BITS != keys)
        new_keys, inverse = np.unique(keys[misses], return_inverse=True)
        results = np.array(
            [self.one(*divmod(key, 2**self._BITS)) for key in new_keys.tolist()],
            np.int64,
        )
        self._entries[slots[misses]] = entries[misses] = (
            new_keys << self._BITS | results
        )[inverse]
        return entries % 2**self._BITS
