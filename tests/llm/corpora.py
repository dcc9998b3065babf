"""Small test corpora. All texts, names, numbers and addresses are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

Docs = list[tuple[int | None, str | None]]
_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
_SYLLABLES = "ba che di fö gu ka lé mi no pu ra si tu vo ze".split()


def generate_text(seed: object, n_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def apply_random_edits(text: str, seed: object, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text((seed, index), 1) + "x"
    return " ".join(words)


def make_edge_case_docs() -> Docs:
    """Build docs with nulls, blanks, duplicate IDs and rows, periodic or long text, and varied whitespace."""
    passage = generate_text("passage", 70)
    duplicate_text = generate_text("twin", 90)
    return [
        (0, None),
        (1, ""),
        (2, " \t\r\n"),
        (3, "one"),
        (4, "ONE"),
        (5, duplicate_text),
        (5, duplicate_text),
        (5, f"{generate_text(5, 30)} {passage}"),
        (None, f"{passage} {generate_text(6, 40)}"),
        (None, None),
        (None, generate_text("nameless", 60)),
        (-7, f"{generate_text(7, 20)}\n{passage}\n{generate_text(8, 20)}\n{passage}"),
        (8, duplicate_text.replace(" ", "\x0b \x0c")),
        (9, apply_random_edits(duplicate_text, 9, 1)),
        (10, "a" * 3000),
        (11, "ha ho " * 700),
        (12, "ho ha " * 40),
        (13, "  İstanbul ΟΔΟΣ 😀😀 é  \n\n x\x00y\x1cz it's <|endoftext|>!\x85 \t"),
        (
            2**40,
            f"{generate_text('long', 30_000)} {passage} {generate_text('long', 60)}",
        ),
    ]


def create_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    return create_df(spark, "doc_id long, text string", docs)


def write_documents(folder: Path, docs: Docs) -> str:
    """Write `docs` as a multi-file Parquet table with a null source in about a third of the rows."""
    rows = [
        (
            {
                "doc_id": doc_id,
                "text": text,
                "source": f"s{len(text) % 3}",
                "n_chars": len(text),
            }
            if text and len(text) % 3
            else {"doc_id": doc_id, "text": text}
        )
        for doc_id, text in docs
    ]
    (folder / "documents.parquet").mkdir()
    for part in range(3):
        table = pa.Table.from_pylist(rows[part::3], _SCHEMA)
        pq.write_table(table, folder / "documents.parquet" / f"{part}.parquet")
    return str(folder)


def read_docs(data_dir: str) -> Docs:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    df: DataFrame, expected_rows: Iterable[tuple], *columns: str
) -> None:
    actual = Counter(collect_tuples(df, *columns))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"{list(actual - expected)[:3]} instead of {list(expected - actual)[:3]}"
