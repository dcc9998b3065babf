"""Regular-expression matches with their offsets and surroundings, by built-in functions alone."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 48


def build_word_pattern(words: str | Iterable[str]) -> str:
    """A pattern for any of `words`, which may be one text of them. Longer ones are tried first."""
    listed = words.split() if isinstance(words, str) else words
    return f"(?:{'|'.join(map(re.escape, sorted(listed, key=len, reverse=True))) or '(?!)'})"


def find_matches(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """The leftmost, non-overlapping, non-empty matches of each pattern in column `text`.

    The other columns of `texts` must identify a text, and rows that repeat them count once. They
    are returned with the pattern's name as `kind`, the `value`, its `start` and `end` in code
    points, its `byte_start`, and up to `CONTEXT_CHARS` `before` and `after` it, other matches
    included. The work is linear in a text's length, and only matches are shuffled.
    """
    keys = [name for name in texts.columns if name != "text"]
    values = {
        f"_{kind}": F.regexp_extract_all("text", F.lit(p), 0)
        for kind, p in patterns.items()
    }
    by_kind = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.col(f"_{kind}").alias("values"),
            F.when(F.size(f"_{kind}") > 0, F.split("text", pattern)).alias("gaps"),
        )
        for kind, pattern in patterns.items()
    ]
    following = F.slice("gaps", 2, F.size("values")).alias("following")
    pieces = (
        texts.withColumns(values)
        .select(*keys, F.inline(F.array(*by_kind)))
        .filter("gaps IS NOT NULL")
        .select(*keys, "kind", F.posexplode(F.arrays_zip("values", "gaps", following)))
        .filter("col.values IS NOT NULL")
        .select(
            *(*keys, "kind", "pos"),
            F.col("col.values").alias("value"),
            F.right("col.gaps", F.lit(CONTEXT_CHARS)).alias("before"),
            F.left("col.following", F.lit(CONTEXT_CHARS)).alias("after"),
            F.length("col.gaps").alias("gap_chars"),
            F.octet_length("col.gaps").alias("gap_bytes"),
        )
        .distinct()
    )
    so_far = Window.partitionBy(*keys, "kind").orderBy("pos")
    end = F.sum(F.col("gap_chars") + F.length("value")).over(so_far)
    byte_end = F.sum(F.col("gap_bytes") + F.octet_length("value")).over(so_far)
    # No match is empty, so as many neighbours as characters always fill the context.
    width = F.lit(CONTEXT_CHARS)
    tails = F.collect_list(F.right(F.concat("before", "value"), width))
    heads = F.collect_list(F.left(F.concat("value", "after"), width))
    earlier = F.array_join(tails.over(so_far.rowsBetween(-CONTEXT_CHARS, -1)), "")
    later = F.array_join(heads.over(so_far.rowsBetween(1, CONTEXT_CHARS)), "")
    return pieces.select(
        *(*keys, "kind", "value"),
        F.right(F.concat(earlier, "before"), width).alias("before"),
        F.left(F.concat("after", later), width).alias("after"),
        (end - F.length("value")).alias("start"),
        end.alias("end"),
        (byte_end - F.octet_length("value")).alias("byte_start"),
    )
