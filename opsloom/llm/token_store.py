"""Storage for a tokenised corpus as binary shards with random access to tokens.

Tasks write uniquely named shards, and Spark commits a manifest that lists them. Task retries
therefore cannot corrupt a store, and files not listed in the manifest are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.llm.addressable import Shard, write_shard
from opsloom.llm.batches import map_batches, iter_rows
from opsloom.llm.corpus import KEY, document_key, materialize, text_bytes
from opsloom.llm.tokenizing import library_encoder
from opsloom.sinks.folder import Folder

TOKENS_PER_SHARD = 2**21
_MANIFEST_SCHEMA = "file string, start long, n_tokens long"
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class TokenStore:
    """A token store rooted at `path`, which must be accessible to both Spark and Arrow."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: str,
        *,
        end_id: int,
        shard_tokens: int = TOKENS_PER_SHARD,
    ) -> None:
        """Tokenise and write `docs` in ascending `doc_id` order, appending `end_id` to each.

        A null or empty text produces only `end_id`. Null ids sort last, ties are broken by text
        hash, and duplicate rows are preserved. A shard holds whole documents and is closed once it
        reaches `shard_tokens`. Raises `FileExistsError` if the store already exists.
        """
        folder = Folder(self.spark, self.path)
        if folder.exists("manifest"):
            raise FileExistsError(folder.path("manifest"))
        folder.make("shards")
        sorted_docs = (
            docs.select(
                *document_key(),
                F.col("doc_id").cast("long"),
                text_bytes().alias("text"),
            )
            .repartitionByRange(*KEY)
            .sortWithinPartitions(*KEY)
            .drop(*KEY)
        )
        write_partition = partial(
            _write_shards, folder.path("shards"), vocabulary, end_id, shard_tokens
        )
        manifest_entries = map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA)
        shards = materialize(
            manifest_entries.withColumn("range", F.spark_partition_id())
        )
        # Offsets are partition-local. Add the prefix sum of partition totals to make them global.
        partition_totals = dict(shards.groupBy("range").sum("n_tokens").collect())
        sizes = (
            partition_totals.get(partition_id, 0)
            for partition_id in range(max(partition_totals, default=0))
        )
        offsets_sql = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
        global_start = F.col("start") + F.get(
            F.expr(f"array({offsets_sql})"), F.col("range")
        )
        shards.withColumn("start", global_start).drop("range").write.parquet(
            folder.path("manifest")
        )

    def manifest(self) -> DataFrame:
        """Return each shard's `file`, `start` (position of its first token) and `n_tokens`."""
        folder = Folder(self.spark, self.path)
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            folder.literal_path("manifest")
        )

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start`, `n_tokens` and `ids` (little-endian uint32 bytes)."""
        shards = self.manifest()
        num_partitions = shards.count() // _SHARDS_PER_TASK + 1
        schema = "doc_id long, start long, n_tokens long, ids binary"
        read_partition = partial(_read_documents, self._shard_folder())
        return map_batches(
            shards.repartition(num_partitions, "file"), read_partition, schema
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the token `id` at each distinct `position`, skipping out-of-range positions."""
        first_position = F.col("start")
        last_position = F.col("start") + F.col("n_tokens") - 1
        bucket_bits = TOKENS_PER_SHARD.bit_length()
        buckets = F.explode(
            F.sequence(
                F.shiftright(first_position, bucket_bits),
                F.shiftright(last_position, bucket_bits),
            )
        )
        lookups = (
            positions.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("zone", F.shiftright("position", bucket_bits))
            .join(self.manifest().withColumn("zone", buckets), "zone")
            .filter(F.col("position").between(first_position, last_position))
            .select("file", "start", "position")
            .sortWithinPartitions("position")
        )
        read_partition = partial(_read_tokens, self._shard_folder())
        return map_batches(lookups, read_partition, "position long, id long")

    def _shard_folder(self) -> str:
        return Folder(self.spark, self.path).path("shards")


def _locate(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop folder URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", folder), safe="/:@"))


def _write_shards(
    folder: str,
    vocabulary: str,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    fs, path = _locate(folder)
    start = 0
    for shard in _tokenize_into_shards(batches, vocabulary, shard_tokens):
        filename = f"{uuid.uuid4().hex}.dac"
        token_lists = shard["ids"].combine_chunks()
        end_offsets = np.cumsum(token_lists.value_lengths().to_numpy())
        ids = np.insert(token_lists.flatten().to_numpy(), end_offsets, end_id)
        end_offsets += np.arange(1, len(end_offsets) + 1)
        with fs.open_output_stream(f"{path}/{filename}") as file:
            write_shard(file, shard["doc_id"].combine_chunks(), end_offsets, ids)
        yield [[filename], [start], [len(ids)]]
        start += len(ids)


def _tokenize_into_shards(
    batches: Iterator[pa.RecordBatch], vocabulary: str, shard_tokens: int
) -> Iterator[pa.Table]:
    """Tokenise documents and yield one table of `doc_id` and `ids` per shard."""
    buffer = pa.schema(
        {"doc_id": pa.int64(), "ids": pa.list_(pa.int32())}
    ).empty_table()
    for batch in batches:
        ids = library_encoder(vocabulary)(batch["text"])
        buffer = pa.concat_tables(
            [buffer, pa.table({"doc_id": batch["doc_id"], "ids": ids})]
        )
        token_counts = (
            np.concatenate([chunk.value_lengths() for chunk in buffer["ids"].chunks])
            + 1
        )
        while (
            num_docs := np.searchsorted(np.cumsum(token_counts), shard_tokens) + 1
        ) <= len(token_counts):
            yield buffer[:num_docs]
            buffer, token_counts = buffer[num_docs:], token_counts[num_docs:]
    if len(buffer):
        yield buffer


def _read_documents(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    fs, path = _locate(folder)
    for filename, start, n_tokens in (
        row for batch in batches for row in iter_rows(batch.columns)
    ):
        with fs.open_input_file(f"{path}/{filename}") as file:
            shard = Shard(file)
            (doc_ids, offsets), ids = shard.documents(), shard.tokens(0, n_tokens)
        buffers = [
            None,
            pa.py_buffer((ids.itemsize * offsets).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_ids), buffers)
        yield [doc_ids, start + offsets[:-1], np.diff(offsets), packed_ids]


def _read_tokens(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    fs, path = _locate(folder)
    for batch in batches:
        for (filename, start), rows in groupby(
            iter_rows(batch.columns), itemgetter(0, 1)
        ):
            offsets = [position - start for _, _, position in rows]
            with fs.open_input_file(f"{path}/{filename}") as file:
                shard = Shard(file)
                ids = [int(shard.tokens(offset, offset + 1)[0]) for offset in offsets]
            yield [start + np.array(offsets), ids]
