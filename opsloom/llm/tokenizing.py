"""Text tokenisation with caching, so each distinct piece of text is encoded only once."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from opsloom.llm.batches import flatten_binary_array, sizes_to_offsets, apply_arrow_udf
from opsloom.llm.corpus import text_bytes

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
CACHE_BYTES = 48 * 1024 * 1024
_PIECES_PER_BATCH = 20_000
_SAFE_STEPS = {"NFC", "NFD", "Lowercase", "Replace", "Split", "ByteLevel"}


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _build_byte_mask(string.whitespace.encode())
_IS_LETTER = _build_byte_mask(string.ascii_letters.encode())
# Covers the second-to-last byte of every non-ASCII whitespace character.
_MAY_BE_MULTIBYTE_SPACE = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder` (default: `$TOKENIZER_DIR`).

    The file must be available on every node.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts piece by piece, caching up to `CACHE_BYTES` of encoded pieces.

    Texts are split at boundaries that no token can span: at the start of whitespace, and between a
    letter and a punctuation mark. `encode` returns a list of token ids for each uncached piece.
    """

    def __init__(self, spec: dict, encode: Callable[[list[str]], pa.ListArray]) -> None:
        for step in chain(
            _flatten_steps(spec["normalizer"]), _flatten_steps(spec["pre_tokenizer"])
        ):
            if step["type"] not in _SAFE_STEPS or step.get("add_prefix_space"):
                raise ValueError(
                    f"Texts cannot be encoded word by word after the step {step}."
                )
        added_token_bytes = "".join(
            token["content"] for token in spec["added_tokens"]
        ).encode()
        self._is_mark = _build_byte_mask(
            set(string.punctuation.encode()) - set(added_token_bytes)
        )
        self._encode = encode
        self._forget()

    def __call__(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each text."""
        content, text_offsets = flatten_binary_array(texts)
        piece_offsets = self._cuts(content, text_offsets)
        buffers = [
            None,
            pa.py_buffer(piece_offsets.astype(np.int32)),
            pa.py_buffer(content),
        ]
        pieces = pa.Array.from_buffers(
            pa.binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices)
        token_offsets = ids.offsets.take(np.searchsorted(piece_offsets, text_offsets))
        return pa.ListArray.from_arrays(token_offsets, ids.values)

    def _cuts(self, content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        # Setting this bit lowercases ASCII letters, so one fast range check finds all non-letters.
        lowercased = content[2:] | 0x20
        candidates = (
            np.flatnonzero((lowercased < ord("a")) | (lowercased > ord("z"))) + 2
        )
        byte = content[candidates]
        prev_byte = content[candidates - 1]
        after_space = (
            _IS_SPACE[prev_byte]
            | (prev_byte >= 0x80) & _MAY_BE_MULTIBYTE_SPACE[content[candidates - 2]]
        )
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[candidates] = (
            _IS_SPACE[byte] & ~after_space | self._is_mark[byte] & _IS_LETTER[prev_byte]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, distinct_pieces: pa.BinaryArray) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = distinct_pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        texts = (
            piece.decode(errors="replace")
            for piece in cache_misses.to_numpy(zero_copy_only=False)
        )
        encoded = [
            self._encode(list(batch)) for batch in batched(texts, _PIECES_PER_BATCH)
        ]
        self._pieces, self._ids = (
            pa.concat_arrays([self._pieces, cache_misses]),
            pa.concat_arrays([self._ids, *encoded]),
        )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step and step["type"] == "Sequence":
        return step.get("normalizers") or step.get("pretokenizers") or []
    return [step] if step else []


def load_tokenizer(path: str) -> tuple[Tokenizer, dict]:
    """Return the tokenizer, with truncation and padding disabled, and its parsed JSON spec."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as file:
        return tokenizer, json.load(file)


@lru_cache(maxsize=1)
def library_encoder(path: str) -> PieceEncoder:
    """Return an encoder for `path` backed by the `tokenizers` library, cached per process."""
    tokenizer, spec = load_tokenizer(path)

    def encode(pieces: list[str]) -> pa.ListArray:
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                pieces, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(np.fromiter(map(len, ids), np.int64)), flat_ids
        )

    return PieceEncoder(spec, encode)


def token_ids(path: str) -> Column:
    """Return the token ids of the `text` column, without adding special tokens."""
    return apply_arrow_udf(
        lambda texts: library_encoder(path)(texts), "array<int>", text_bytes()
    )


def token_count(path: str) -> Column:
    """Count the tokens in `text` without transferring their ids from Python to the JVM."""

    def count_tokens(texts: pa.BinaryArray) -> pa.Array:
        return library_encoder(path)(texts).value_lengths()

    return apply_arrow_udf(count_tokens, "int", text_bytes())
