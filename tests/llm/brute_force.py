"""Brute-force reference implementations that compute expected report output from whole texts."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

from tokenizers import Tokenizer

from tests.llm.corpora import Docs

_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def sliding_windows[T: (tuple, bytes)](symbols: T, window_size: int) -> list[T]:
    return [
        symbols[start : start + window_size]
        for start in range(len(symbols) - window_size + 1)
    ]


def nulls_last(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def build_coverage_mask(
    size: int, window_flags: list[bool], window_size: int
) -> list[bool]:
    is_covered = [False] * size
    for start, is_flagged in enumerate(window_flags):
        if is_flagged:
            is_covered[start : start + window_size] = [True] * window_size
    return is_covered


def find_repeated_bytes(
    docs: Docs, window_size: int = 200, keep_first: bool = False
) -> Iterator[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window
        for _, text in encoded_docs
        for window in sliding_windows(text, window_size)
    )
    seen = set()
    for doc_id, text in sorted(encoded_docs, key=lambda doc: nulls_last(doc[0])):
        duplicate_flags = []
        for window in sliding_windows(text, window_size):
            duplicate_flags.append(window in seen if keep_first else counts[window] > 1)
            if keep_first:
                seen.add(window)
        removal_mask = build_coverage_mask(len(text), duplicate_flags, window_size)
        deduplicated = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removal_mask), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), digest(deduplicated)


def find_repeated_passages(docs: Docs, window_size: int = 50) -> Iterator[tuple]:
    first_doc_ids = {}
    for doc_id, text in sorted(docs, key=lambda doc: nulls_last(doc[0])):
        words = split_words(text)
        duplicate_flags = [
            first_doc_ids.setdefault(window, doc_id) != doc_id
            for window in sliding_windows(words, window_size)
        ]
        removal_mask = build_coverage_mask(len(words), duplicate_flags, window_size)
        deduplicated = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removal_mask), digest(deduplicated)


def find_near_duplicates(docs: Docs, shingle_size: int = 5) -> Iterator[tuple]:
    lowercase_words = [
        split_words((text or "").encode().lower().decode()) for _, text in docs
    ]
    shingle_sets = [
        set(sliding_windows(words, shingle_size) or [words]) if words else set()
        for words in lowercase_words
    ]
    inverted_index = defaultdict(list)
    clusters = [{row} for row in range(len(docs))]
    for row, shingles in enumerate(shingle_sets):
        for candidate, n_shared in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 75 * (
                len(shingles) + len(shingle_sets[candidate]) - n_shared
            ):
                for member in (merged_cluster := clusters[row] | clusters[candidate]):
                    clusters[member] = merged_cluster
        for shingle in shingles:
            inverted_index[shingle].append(row)
    for (doc_id, _), shingles, cluster in zip(docs, shingle_sets, clusters):
        min_doc_id = min((docs[member][0] for member in cluster), key=nulls_last)
        yield doc_id, len(shingles), min_doc_id, doc_id == min_doc_id


def compute_quality_metrics(docs: Docs) -> Iterator[tuple]:
    for doc_id, text in docs:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        counts = Counter(windows := sliding_windows(words, 5))
        n_repeated_words = sum(
            build_coverage_mask(
                len(words), [counts[window] > 1 for window in windows], 5
            )
        )
        yield (
            *(
                doc_id,
                len(words),
                sum(map(len, words)),
                len(re.findall("[#*$%&|<>]", text or "")),
            ),
            sum(line in lines[:index] for index, line in enumerate(lines)),
            *(
                n_repeated_words,
                len(words) < 10 or 100 * n_repeated_words > 20 * len(words),
            ),
        )


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in _PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def personal_data(docs: Docs) -> Iterator[tuple]:
    for doc_id, text in docs:
        spans = find_pii_spans(text)
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        yield doc_id, *(counts[kind] for kind in _PII_PATTERNS), digest(
            serialized_spans
        )


def encode_with_reference_tokenizer(
    tokenizer_path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def round_trip_tokens(docs: Docs, tokenizer_path: str) -> Iterator[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for (doc_id, _), ids in zip(
        docs,
        encode_with_reference_tokenizer(tokenizer_path, [text for _, text in docs]),
    ):
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        yield doc_id, len(ids), digest(" ".join(map(str, ids))), digest(decoded)


def compute_stored_tokens(docs: Docs, tokenizer_path: str) -> Iterator[tuple]:
    for (doc_id, _), ids in zip(
        docs,
        encode_with_reference_tokenizer(tokenizer_path, [text for _, text in docs]),
    ):
        content = b"".join(token_id.to_bytes(4, "little") for token_id in [*ids, 0])
        yield doc_id, len(ids) + 1, zlib.crc32(content)
