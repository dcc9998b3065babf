"""Vectorized byte-pair encoding (BPE) using greedy longest match with an exact fallback.

A token sequence is the BPE encoding of a word if and only if each adjacent pair is the encoding of
its own text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Words are therefore
tokenized greedily, all adjacent pairs are validated at once, and merges run only on the words that
fail validation. This keeps the number of sequential steps small.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsloom.llm.batches import changes, sizes_to_offsets, apply_arrow_udf
from opsloom.llm.corpus import text_bytes
from opsloom.llm.tokenizing import PieceEncoder, load_tokenizer

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text into an `ids` column using a byte-level BPE `tokenizers` file.

    The ids match the `tokenizers` library's output with no special tokens added. Special tokens
    that appear literally in the text are recognized. Null and empty texts produce no ids. If
    `round_trip` is set, the `decoded` column from `decode_ids` is added in the same pass.
    """

    def encode_batch(texts: pa.BinaryArray) -> pa.StructArray:
        codec = _load_codec(tokenizer_path)
        ids = codec.encode(texts)
        decoded = codec.decode(ids) if round_trip else pa.nulls(len(ids), pa.string())
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    encoded = apply_arrow_udf(
        encode_batch, "ids array<int>, decoded string", text_bytes()
    )
    output_columns = ("ids", "decoded") if round_trip else ("ids",)
    return docs.withColumns({name: encoded[name] for name in output_columns})


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids` into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>")
    decoded = apply_arrow_udf(
        lambda batch: _load_codec(tokenizer_path).decode(batch), "string", ids
    )
    return df.withColumn("decoded", decoded)


class MergeRules:
    """BPE merge rules, vectorized over a batch of words.

    A batch is two parallel arrays: the token ids and the word index of each, in ascending order.
    """

    def __init__(self, rules: np.ndarray, size: int) -> None:
        """Index `rules`, rows of (left, right, merged) ids in rank order, all below `size`."""
        self._size, self._never = size, len(rules)
        self._left, self._right, self._merged = rules.T
        self._pairs = pd.Index(self._left * size + self._right)
        self._rank = np.full(size, -1)
        self._rank[self._merged] = ranks = np.arange(len(rules))
        max_input_rank = np.maximum(self._rank[self._left], self._rank[self._right])
        if (self._rank[self._merged] != ranks).any() or (max_input_rank >= ranks).any():
            raise ValueError("Every token must come from one merge of earlier tokens.")
        self._build_trie(rules)

    def encode(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a batch of words and return the token ids and their word indices."""
        tokens, token_word_ids = self.propose(symbols, word_ids)
        pair_idx = np.flatnonzero(token_word_ids[1:] == token_word_ids[:-1])
        invalid_words = token_word_ids[
            pair_idx[~self.compatible(tokens[pair_idx], tokens[pair_idx + 1])]
        ]
        is_valid = ~np.isin(token_word_ids, invalid_words)
        needs_merge = np.isin(word_ids, invalid_words)
        return _concat_in_word_order(
            [
                (tokens[is_valid], token_word_ids[is_valid]),
                self.merge(symbols[needs_merge], word_ids[needs_merge]),
            ]
        )

    def propose(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match, from left to right."""
        is_boundary = np.append(changes(word_ids), True)
        longest_match = symbols.copy()
        match_ends = np.arange(1, len(symbols) + 1)
        starts = np.arange(len(symbols))
        node = symbols
        length = 1
        while len(starts):
            is_active = ~is_boundary[starts + length]
            starts, node = starts[is_active], node[is_active]
            edge = self._edges.get_indexer(node * self._size + symbols[starts + length])
            starts = starts[edge >= 0]
            node = self._child[edge[edge >= 0]]
            length = length + 1
            is_token = node < self._size
            longest_match[starts[is_token]] = node[is_token]
            match_ends[starts[is_token]] = starts[is_token] + length

        is_selected = np.zeros(len(symbols), bool)
        positions = np.flatnonzero(is_boundary[:-1])
        while len(positions):
            is_selected[positions] = True
            positions = match_ends[positions][~is_boundary[match_ends[positions]]]
        return longest_match[is_selected], word_ids[is_selected]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the text of each token pair encodes back to the same pair.

        The merges that built the two tokens are undone in reverse rank order. A pair is invalid if,
        at any step, the tokens at its boundary match a rule that precedes the merge just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = np.full(len(left), self._never)
        while len(pairs):
            has_conflict = self._rank_of(left, right) < rank_limit
            is_compatible[pairs[has_conflict]] = False
            max_rank = np.maximum(self._rank[left], self._rank[right])
            is_active = ~has_conflict & (max_rank >= 0)
            pairs = pairs[is_active]
            left = left[is_active]
            right = right[is_active]
            max_rank = max_rank[is_active]
            # Rank ties are merged left to right, so the right token is the more recent merge.
            split_right = self._rank[right] == max_rank
            left = np.where(split_right, left, self._right[max_rank])
            right = np.where(split_right, self._left[max_rank], right)
            rank_limit = max_rank + split_right
        return is_compatible

    def merge(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run exact BPE, applying the lowest-rank merge in each word until none applies.

        A merge can only be preempted from within the maximum token length. Segments of a very long
        word are therefore merged in parallel, each using the lowest-rank rule in its neighborhood.
        """
        finished = [(symbols[:0], word_ids[:0])]
        tokens = symbols.copy()
        while len(tokens):
            is_word_start = changes(word_ids)
            rank = self._rank_of(tokens, np.roll(tokens, -1))
            rank[np.roll(is_word_start, -1)] = self._never
            is_active = np.isin(word_ids, word_ids[rank < self._never], kind="table")
            finished.append((tokens[~is_active], word_ids[~is_active]))
            idx = np.flatnonzero(
                (rank < self._never) & (rank == self._least_near(rank, is_word_start))
            )
            # In a run of identical tokens, merge at every other position from the start of the run.
            run_start = np.maximum.accumulate(
                np.where(changes(idx - np.arange(len(idx))), idx, 0)
            )
            idx = idx[
                ((idx - run_start) % 2 == 0) & (rank[run_start - 1] != rank[run_start])
            ]
            tokens[idx], is_active[idx + 1] = self._merged[rank[idx]], False
            tokens = tokens[is_active]
            word_ids = word_ids[is_active]
        return _concat_in_word_order(finished)

    def _least_near(self, rank: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return the minimum rank over each token's segment and adjacent segments of its word."""
        is_segment_start = is_word_start.copy()
        is_segment_start[:: self._longest] = True
        starts = np.flatnonzero(is_segment_start)
        segment_min = np.minimum.reduceat(rank, starts)
        is_first_segment = is_word_start[starts]
        prev_min = np.where(is_first_segment, segment_min, np.roll(segment_min, 1))
        next_min = np.where(
            np.roll(is_first_segment, -1), segment_min, np.roll(segment_min, -1)
        )
        return np.minimum.reduce([prev_min, segment_min, next_min])[
            np.cumsum(is_segment_start) - 1
        ]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        rank = self._pairs.get_indexer(left * self._size + right)
        return np.where(rank < 0, self._never, rank)

    def _build_trie(self, rules: np.ndarray) -> None:
        """Build a trie of the tokens that re-encode to themselves, using token ids as node ids."""
        token_symbols: dict[int, tuple[int, ...]] = {}
        for left, right, merged in rules.tolist():
            token_symbols[merged] = token_symbols.get(
                left, (left,)
            ) + token_symbols.get(right, (right,))
        self._longest = max(map(len, token_symbols.values()), default=1)
        symbols = np.array(
            [symbol for word in token_symbols.values() for symbol in word], np.int64
        )
        word_ids = np.repeat(
            np.arange(len(rules)), [len(word) for word in token_symbols.values()]
        )
        is_reachable = np.bincount(self.merge(symbols, word_ids)[1]) == 1
        nodes = {
            token_symbols[token]: token for token in self._merged[is_reachable].tolist()
        }
        for word in list(nodes):
            for length in range(2, len(word)):
                nodes.setdefault(word[:length], self._size + len(nodes))
        parents = (nodes.get(word[:-1], word[0]) for word in nodes)
        self._edges = pd.Index(
            [node * self._size + word[-1] for node, word in zip(parents, nodes)]
        )
        self._child = np.array(list(nodes.values()), np.int64)


def _concat_in_word_order(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    tokens, word_ids = map(np.concatenate, zip(*parts))
    order = np.argsort(word_ids, kind="stable")
    return tokens[order], word_ids[order]


class BpeCodec:
    """BPE codec for one tokenizer file. Uses `tokenizers` only to normalize and pre-tokenize."""

    def __init__(self, path: str) -> None:
        tokenizer, spec = load_tokenizer(path)
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        if model["type"] != "BPE" or any(map(model.get, _UNSUPPORTED_OPTIONS)):
            raise ValueError(f"{path} is not a plain BPE vocabulary.")
        if decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {decoder} of {path} is not supported.")
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._cut = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"] | self._added
        vocab_size = max(vocab.values()) + 1
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeRules(np.array(rules, np.int64).reshape(-1, 3), vocab_size)
        self.encode = PieceEncoder(spec, self._encode_pieces)

        # Symbols are indexed by code point. Each added token uses one code point past the alphabet.
        char_to_byte = _build_byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        self._alphabet_end = ord(max(char_to_byte)) + 1
        self._symbol = np.tile(np.arange(-self._alphabet_end, vocab_size), (2, 1))
        for char in char_to_byte:
            self._symbol[:, ord(char)] = vocab[char], vocab[char + suffix]

        token_bytes: list[bytes | None] = [None] * (vocab_size + 1)
        for token, token_id in vocab.items():
            is_byte_level = decoder and all(char in char_to_byte for char in token)
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._texts = pa.array(token_bytes, pa.binary())
        self._separator = b"" if decoder else b" "

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Without a decoder, tokens are joined by spaces."""
        unknown_id = len(self._texts) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        token_bytes = self._texts.take(np.minimum(ids, unknown_id))
        offsets = sizes_to_offsets(id_lists.value_lengths().to_numpy())
        skipped_idx = np.flatnonzero(
            token_bytes.is_null().to_numpy(zero_copy_only=False)
        )
        offsets -= np.searchsorted(skipped_idx, offsets)
        token_lists = pa.ListArray.from_arrays(offsets, token_bytes.drop_null())
        joined = pc.binary_join(token_lists, self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        word_lists = [self._words(piece) for piece in pieces]
        words = [word for word_list in word_lists for word in word_list]
        word_ids = np.repeat(np.arange(len(words)), [len(word) for word in words])
        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), np.uint32
        )
        is_word_end = np.roll(changes(word_ids), -1).astype(np.intp)
        tokens, token_word_ids = self.merges.encode(
            self._symbol[is_word_end, code_points], word_ids
        )
        offsets = np.searchsorted(
            token_word_ids,
            sizes_to_offsets([len(word_list) for word_list in word_lists]),
        )
        return pa.ListArray.from_arrays(offsets, tokens.astype(np.int32))

    def _words(self, piece: str) -> list[str]:
        words = []
        for part in self._around_added.split(piece):
            if part in self._added:
                words.append(chr(self._alphabet_end + self._added[part]))
            else:
                words += [word for word, _ in self._cut(self._normalize(part))]
        return words


@lru_cache(maxsize=1)
def _load_codec(path: str) -> BpeCodec:
    return BpeCodec(path)


def _build_byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 bytes keep their code point; others use U+0100 up."""
    visible = [byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(0x100 + offset): byte for offset, byte in enumerate(remapped)
    }
