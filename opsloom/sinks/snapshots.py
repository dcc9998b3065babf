"""Daily JSON Lines snapshots, stored as directories `yyyy/MM/dd/yyyyMMdd_<system>_<entity>.json`."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from hashlib import sha256
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsloom.functions.columns import named
from opsloom.functions.times import SYDNEY, local_day, time_literal
from opsloom.functions.variants import with_parsed_json
from opsloom.operators.projection import project
from opsloom.sinks.folder import Folder

# Source system identifier used in snapshot names.
SYSTEM = "snow"


def to_json_line(fields: Mapping[str, Column]) -> Column:
    """Serialise `fields` as a JSON object with sorted keys and explicit nulls."""
    sorted_fields = [fields[name].alias(name) for name in sorted(fields)]
    return F.to_json(F.struct(*sorted_fields), {"ignoreNullFields": "false"})


def write_ndjson(df: DataFrame, path: str) -> None:
    """Publish `df` as a directory of JSON Lines files, moving any existing output to `_replaced`."""
    parent, _, name = Folder(df.sparkSession, path).location.rpartition("/")
    folder = Folder(df.sparkSession, parent)
    attempt_id = _new_attempt_id()
    df.select(_row_to_json(df)).write.text(folder.path(f"_drafts/{attempt_id}"))
    folder.swap_in(f"_drafts/{attempt_id}", name, f"_replaced/{name}/{attempt_id}")


def _new_attempt_id() -> str:
    return f"{time.time_ns()}-{uuid.uuid4().hex}"


def _row_to_json(df: DataFrame) -> Column:
    return to_json_line({name: named(name) for name in df.columns})


def snapshot_path(day: Column, entity: Column, system: str = SYSTEM) -> Column:
    """Build the relative snapshot path for an entity and date."""
    midday = F.make_timestamp(
        F.year(day), F.month(day), F.day(day), *map(F.lit, (12, 0, 0))
    )
    date_prefix = F.date_format(midday, "yyyy/MM/dd/yyyyMMdd")
    return F.concat(date_prefix, F.lit(f"_{system}_"), entity, F.lit(".json"))


class SnapshotStore:
    """Reads and publishes snapshots under a root directory.

    Each snapshot is written to `_drafts` and renamed into place once complete. The previous version
    moves to `_replaced`, and readers fall back to it if a job fails between the two renames.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)

    def publish(self, lines: DataFrame, names: Sequence[str]) -> None:
        """Publish the named snapshots from (`snapshot_path`, `line`) rows in a single write.

        A name with no rows produces an empty snapshot. Other snapshots are left unchanged.
        """
        if not names:
            return
        attempt_id = _new_attempt_id()
        path_hash = F.sha2("snapshot_path", 256).alias("slot")
        staging_dir = f"_drafts/{attempt_id}"
        lines.select("line", path_hash).write.partitionBy("slot").text(
            self._folder.path(staging_dir)
        )
        for name in names:
            source = f"{staging_dir}/slot={sha256(name.encode()).hexdigest()}"
            target = _folder_name(name)
            self._folder.make(source)
            self._folder.swap_in(source, target, f"_replaced/{target}/{attempt_id}")

    def write_daily_snapshot(
        self,
        df: DataFrame,
        system: str,
        entity: str,
        run_at: datetime,
        time_zone: str = SYDNEY,
    ) -> str:
        """Publish `df` as the entity's snapshot for the run's local date and return its name."""
        path = snapshot_path(
            local_day(time_literal(run_at), time_zone), F.lit(entity), system
        )
        (name,) = self._spark.range(1).select(path).first()
        self.publish(project(df, snapshot_path=path, line=_row_to_json(df)), [name])
        return name

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the named snapshots into a `snapshot_path` column and a variant `record` column."""
        if not names:
            return self._spark.createDataFrame(
                [], "snapshot_path string, record variant"
            )
        lines = self._spark.read.text(
            [self._folder.literal_path(self._locate(name)) for name in names]
        )
        path_pattern = r"([^/]+/\d\d/\d\d/[^/]+\.json)/(?:[0-9a-f-]+/)?[^/]+$"
        encoded_path = F.regexp_extract("_metadata.file_path", path_pattern, 1)
        lines = project(
            lines, "value", snapshot_path=F.url_decode(F.url_decode(encoded_path))
        )
        return with_parsed_json(lines, F.col("value"), "record").drop("value")

    def _locate(self, name: str) -> str:
        target = _folder_name(name)
        if self._folder.exists(target):
            return target
        return self._folder.last(f"_replaced/{target}/*") or target


def _folder_name(snapshot_name: str) -> str:
    """Percent-encode the base name, since entity names come from the data and may not be path-safe."""
    *date_parts, base_name = snapshot_name.split("/", 3)
    return "/".join([*date_parts, quote(base_name, safe="")])
