"""Secret scanning with a high-recall regex and a random forest to filter out false positives.

The forest is trained with Spark ML on manually triaged findings, then compiled to a single SQL
expression. Scans therefore use only built-in functions, and the model can be serialised as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsloom.llm.corpus import document_key, materialize
from opsloom.llm.matches import build_word_pattern, find_matches

MAX_TRAINING_ROWS = 20_000

# Candidates are values that follow `=` or `:`, and long tokens that contain a digit.
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:][ "']{0,2})(?!/)[!#-&*+./0-9?-Z^_a-z~-]{8,}+"""
_OPAQUE_TOKEN_PATTERN = r"(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+"
_CANDIDATE_PATTERN = rf"(?<![A-Za-z0-9+/_-])(?:{_ASSIGNED_VALUE_PATTERN}|{_OPAQUE_TOKEN_PATTERN})={{0,2}}"

# Words that are common in identifiers, file names and placeholders but rare in random strings.
DICTIONARY = tuple("""
    access account admin and api app auth build cache change class client code config create data
    default demo dev dummy env error event example fake file for from get handler here host http
    image index info insert item key list local log main manager message model module name new
    number object page pass password path placeholder process project read redacted release replace
    report request response sample secret server service session set some string system table temp
    test text the thing this time token type update user util value version view with word xxx your
""".split())
_CREDENTIAL_WORDS = (
    "apikey auth authorization bearer credential key passwd password pwd secret token"
)
_IDENTIFIER_WORDS = (
    "checksum commit digest etag hash id integrity md5 order revision sha uuid"
)
_EXAMPLE_WORDS = "dummy e.g example fake placeholder replace sample"
_EXAMPLE_PATHS = (
    "doc docs example examples fixture fixtures mock readme sample spec test tests"
)
_GENERATED_PATHS = "dist lock map min sum svg vendor"
_SETTINGS_PATHS = (
    "cfg conf config credentials deploy env ini properties settings tfvars yaml yml"
)


@dataclass(frozen=True)
class Forest:
    """A random forest. Each tree is a SQL expression over `features` returning 1 for a secret."""

    trees: Sequence[str]
    dictionary: Sequence[str] = DICTIONARY

    def score(self, findings: DataFrame) -> DataFrame:
        """Add the feature columns and `score`, the fraction of trees that predict a secret."""
        votes = F.array(*map(F.expr, self.trees))
        vote_fraction = F.aggregate(
            votes, F.lit(0), lambda acc, vote: acc + vote
        ) / len(self.trees)
        return findings.withColumns(features(self.dictionary)).withColumn(
            "score", vote_fraction
        )


def scan_secrets(
    docs: DataFrame, path: Column, forest: Forest, *, min_score: float = 0.5
) -> DataFrame:
    """Return every candidate in `docs`, setting `is_secret` when `score` is at least `min_score`.

    Each row has `doc_id`, `path`, `start` and exclusive `end` in code points, the `value` and the
    text `before` and `after` it, so it can be triaged and passed to `train_forest`. Texts without
    candidates produce no rows, null paths are treated as empty, and input rows are deduplicated.
    """
    texts = docs.select(
        *document_key(),
        "doc_id",
        path.cast("string").alias("path"),
        F.col("text").cast("string"),
    )
    return forest.score(find_matches(texts, {"secret": _CANDIDATE_PATTERN})).select(
        *("doc_id", "path", "start", "end", "before", "value", "after", "score"),
        (F.col("score") >= min_score).alias("is_secret"),
    )


def train_forest(
    findings: DataFrame,
    *,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 25,
    depth: int = 8,
    max_rows: int = MAX_TRAINING_ROWS,
) -> Forest:
    """Train a forest on findings with `path`, `before`, `value`, `after` and an `is_secret` label.

    At most `max_rows` rows are sampled by content hash. Rows with a null value or label are dropped.
    If either class is missing, training is skipped and the forest flags every candidate as a secret.
    """
    columns = ("path", "before", "value", "after", "is_secret")
    feature_cols = features(dictionary)
    row_hash = F.xxhash64(*columns)
    labelled = findings.select(*columns).dropna(subset=["value", "is_secret"])
    # Downsample first so the load on the task that applies the limit does not grow with the input.
    sample_modulus = max(labelled.count() // max_rows, 1)
    sample = materialize(
        labelled.filter(row_hash % sample_modulus == 0)
        .orderBy(row_hash)
        .limit(max_rows)
        .withColumns(feature_cols)
        .select(*feature_cols, F.col("is_secret").cast("double").alias("label"))
    )
    if sample.select("label").distinct().count() < 2:
        return Forest(["1"], dictionary)
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(sample)
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1).fit(vectors)
    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)", model.toDebugString
    )
    return Forest(
        [_tree_to_sql(nodes, list(feature_cols)) for _ in range(trees)], dictionary
    )


def features(dictionary: Sequence[str] = DICTIONARY) -> dict[str, Column]:
    """Build the forest's feature columns, keyed by name."""
    value, path, before, after = (
        F.coalesce(name, F.lit("")) for name in ("value", "path", "before", "after")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return (
            F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
        ) / length

    def has_keyword(text: Column, keywords: str, suffix_pattern: str = "") -> Column:
        normalized = F.lower(F.regexp_replace(text, "([a-z])([A-Z])", "$1 $2"))
        return normalized.rlike(
            f"(?<![a-z]){build_word_pattern(keywords)}(?![a-z]){suffix_pattern}"
        )

    feature_cols = {
        "n_chars": length,
        "transitions": (
            F.regexp_count(value, F.lit("[a-z]+|[A-Z]+|[0-9]+|[\\W_]+")) - 1
        )
        / length,
        "repeats": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "digits": match_ratio("[0-9]"),
        "marks": match_ratio("[\\W_]"),
        "dictionary_coverage": match_ratio(f"(?i){build_word_pattern(dictionary)}"),
        "example_path": has_keyword(path, _EXAMPLE_PATHS),
        "generated_path": has_keyword(path, _GENERATED_PATHS),
        "settings_path": has_keyword(path, _SETTINGS_PATHS),
        "assigned": before.rlike(r"""[=:][ "']{0,2}\z"""),
        "named_credential": has_keyword(before, _CREDENTIAL_WORDS, r"[^a-z]*\z"),
        "named_identifier": has_keyword(before, _IDENTIFIER_WORDS, r"[^a-z]*\z"),
        "near_credential": has_keyword(
            F.concat_ws(" ", before, after), _CREDENTIAL_WORDS
        ),
        "near_example": has_keyword(
            F.concat_ws(" ", before, after), _EXAMPLE_WORDS, r"(?!\.[a-z])"
        ),
    }
    return {name: feature.cast("double") for name, feature in feature_cols.items()}


def _tree_to_sql(nodes: Iterator[re.Match], feature_names: list[str]) -> str:
    """Consume the next tree from `nodes`, given in preorder, and return its SQL expression."""
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction:
        return prediction
    left = _tree_to_sql(nodes, feature_names)
    right = _tree_to_sql(nodes, feature_names)
    return f"if({feature_names[int(feature_index)]} <= {threshold}D, {left}, {right})"
