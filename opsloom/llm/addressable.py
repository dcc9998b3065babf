"""Token shard file format, based on directly addressable codes (DACs).

Token IDs are assigned codes by descending frequency, and codes are split into bytes. Level 0 stores
the low byte of every code, level 1 the second byte of those that need one, and so on. A bitmap
holds continuation bits, and a token's rank (the number of set bits before it) is its index in the
next level (Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes",
2013).

A file contains `MAGIC`, the section count, the section end offsets (all uint64), and the sections:

    doc_ids int64, has_id uint8, ends int64     one entry per document
    ids uint32                                  the token ID for each code
    per level: chunks uint8, bitmap, directory uint32 (rank at the start of each `RANK_BLOCK`)

All values are little-endian, and the last level has an empty bitmap and directory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from opsloom.llm.batches import sizes_to_offsets

MAGIC = b"TOKDAC01"
RANK_BLOCK = 512
_DOC_IDS, _HAS_ID, _ENDS, _IDS, _FIRST_LEVEL = range(5)


def write_shard(
    file: pa.NativeFile, doc_ids: pa.Array, doc_ends: np.ndarray, token_ids: np.ndarray
) -> None:
    """Write `token_ids` as a shard, with each document's end offset given by `doc_ends`."""
    counts = np.bincount(token_ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_code = np.zeros(len(counts), np.uint32)
    id_to_code[ids_by_frequency] = np.arange(len(ids_by_frequency))
    sections = [
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8),
        doc_ends.astype("<i8"),
        ids_by_frequency.astype("<u4"),
    ]
    codes = id_to_code[token_ids]
    while len(codes):
        has_next = codes > 0xFF
        bitmap = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        rank_directory = sizes_to_offsets(np.bitwise_count(bitmap))[
            : -1 : RANK_BLOCK // 8
        ]
        sections += [codes.astype(np.uint8), bitmap, rank_directory.astype("<u4")]
        codes = codes.compress(has_next) >> 8
    header_size = len(MAGIC) + 8 * (1 + len(sections))
    section_ends = header_size + np.cumsum([section.nbytes for section in sections])
    file.write(MAGIC)
    for part in (np.array([len(sections), *section_ends], "<u8"), *sections):
        file.write(part.tobytes())


class Shard:
    """Random-access shard reader. Fetching any single token reads under 100 bytes per level."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if file.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("This is not a token shard.")
        num_sections = int.from_bytes(file.read_at(8, len(MAGIC)), "little")
        section_ends = np.frombuffer(
            file.read_at(8 * num_sections, len(MAGIC) + 8), "<u8"
        ).tolist()
        if section_ends[-1] != file.size():
            raise ValueError("The token shard is cut off.")
        self._offsets = [len(MAGIC) + 8 * (1 + num_sections), *section_ends]
        self._levels = range(_FIRST_LEVEL, num_sections, 3)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document IDs and their start offsets, with the final end offset appended."""
        null_mask = self._read(_HAS_ID, "u1") == 0
        doc_ids = pa.array(self._read(_DOC_IDS, "<i8"), mask=null_mask)
        return doc_ids, np.concatenate([[0], self._read(_ENDS, "<i8")])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token IDs in the range `[start, stop)`, which must be non-empty."""
        codes = self._codes(self._levels[0], start, stop)
        min_code = int(codes.min())
        max_code = int(codes.max())
        return self._read(_IDS, "<u4", min_code, max_code + 1).take(codes - min_code)

    def _codes(self, level: int, start: int, stop: int) -> np.ndarray:
        codes = self._read(level, "u1", start, stop).astype(np.uint32)
        if level == self._levels[-1]:
            return codes
        block, offset = divmod(start, RANK_BLOCK)
        bitmap = self._read(level + 1, "u1", block * RANK_BLOCK // 8, -(-stop // 8))
        bits = np.unpackbits(bitmap, bitorder="little").view(bool)
        continued = np.flatnonzero(bits[offset : offset + len(codes)])
        if len(continued):
            rank = int(
                self._read(level + 2, "<u4", block, block + 1)[0] + bits[:offset].sum()
            )
            codes[continued] |= self._codes(level + 3, rank, rank + len(continued)) << 8
        return codes

    def _read(
        self, section: int, dtype: str, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        itemsize, (begin, end) = (
            np.dtype(dtype).itemsize,
            self._offsets[section : section + 2],
        )
        nbytes = end - begin if stop is None else (stop - start) * itemsize
        return np.frombuffer(
            self._file.read_at(nbytes, begin + start * itemsize), dtype
        )
