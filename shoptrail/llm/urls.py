"""Classify pages by URL: explicit rules first, then logistic regression on hashed character n-grams."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.arrays import (
    mix64,
    lengths_to_offsets,
    python_values,
    offsets_to_row_indices,
    window_hashes,
)
from shoptrail.llm.batches import configure_session
from shoptrail.llm.learning import Adam, sigmoid
from shoptrail.llm.tables import bounded_sample

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)
FEATURES = 1 << 17
MAX_EXAMPLES_PER_CLASS = 2_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_TRAINING_STEPS = 120
_L2_PENALTY = 1e-4


class Rule(NamedTuple):
    """Assigns ``verdict`` to every URL on ``host`` or one of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression with one weight per n-gram hash, then the intercept. Host and path are hashed separately."""

    weights: np.ndarray

    @classmethod
    def train(
        cls,
        labelled_df: DataFrame,
        max_examples_per_class: int = MAX_EXAMPLES_PER_CLASS,
    ) -> UrlClassifier:
        """Train on ``url`` and the boolean label ``blocked``, sampling a bounded number of distinct rows per class.

        Both classes are weighted equally, regardless of class imbalance. Rows with a null are ignored. If there are
        no blocked examples, the classifier blocks nothing.
        """
        labelled_df = labelled_df.select("url", "blocked").dropna().distinct()
        class_dfs = (
            labelled_df.filter(F.col("blocked") == label) for label in (False, True)
        )
        samples = [
            bounded_sample(df, max_examples_per_class, "url")
            .select(*_parts())
            .toArrow()
            for df in class_dfs
        ]
        class_sizes = [len(sample) for sample in samples]
        examples = pa.concat_tables(samples)
        rows, features, values = _ngram_features(examples["host"], examples["path"])
        targets = np.repeat([0.0, 1.0], class_sizes)
        sample_weights = 0.5 / np.repeat(class_sizes, class_sizes)
        weights = np.zeros(FEATURES + 1)
        optimizer = Adam([weights])
        for step in range(_TRAINING_STEPS):
            errors = (
                sigmoid(np.bincount(rows, weights[features] * values, len(examples)))
                - targets
            ) * sample_weights
            gradient = (
                np.bincount(features, errors[rows] * values, len(weights))
                + _L2_PENALTY * weights
            )
            optimizer.step([gradient], rate=0.2 * (1 - step / _TRAINING_STEPS))
        return cls(weights)

    def block_probability(self, host: Column | str, path: Column | str) -> Column:
        def predict(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            rows, features, values = _ngram_features(hosts, paths)
            return pa.array(
                sigmoid(np.bincount(rows, self.weights[features] * values, len(hosts)))
            )

        return F.arrow_udf(predict, "double")(host, path)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for every row.

    The longest matching rule applies; ties go to the longer host, then to the blocking rule. If no rule matches,
    ``rule`` is null and the page is blocked if its probability exceeds ``threshold``. A URL that is null or has no
    ``://`` is classified with an empty host and path. Duplicate rows are preserved and no shuffle is needed.
    """
    configure_session(pages.sparkSession)
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )[::-1]
    rule_match = F.coalesce(
        *map(_match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
    model_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return (
        pages.select("page_id", *_parts())
        .withColumns(
            {
                "fitting": rule_match,
                "block_probability": classifier.block_probability("host", "path"),
            }
        )
        .withColumn("verdict", F.coalesce("fitting.verdict", model_verdict))
        .select(
            "page_id", "host", "path", "fitting.rule", "verdict", "block_probability"
        )
    )


def _parts() -> list[Column]:
    """Parse ``url`` into ``host`` (ASCII letters lowercased) and ``path`` (without the query and fragment)."""
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    return [
        F.translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _match_rule(rule: Rule) -> Column:
    is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
        "path"
    ).startswith(rule.path)
    return F.when(
        is_match,
        F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        ),
    )


def _ngram_features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, ...]:
    """Return a sparse COO matrix as (rows, features, values). Host and path features are each scaled to unit norm."""
    entries = [
        (np.arange(len(hosts)), np.full(len(hosts), FEATURES), np.ones(len(hosts)))
    ]
    for part_id, column in enumerate((hosts, paths)):
        padded = [f"^{text.lower()}$" for text in python_values(column)]
        rows = offsets_to_row_indices(
            lengths_to_offsets([len(text) for text in padded])
        )
        char_hashes = mix64(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.uint64)
            * 2
            + part_id
        )
        for length in NGRAM_LENGTHS:
            hashes = window_hashes(char_hashes, length)
            valid_starts = np.flatnonzero(rows[: len(hashes)] == rows[length - 1 :])
            ngram_counts = np.bincount(rows[valid_starts])[rows[valid_starts]] * len(
                NGRAM_LENGTHS
            )
            entries.append(
                (
                    rows[valid_starts],
                    (hashes[valid_starts] % FEATURES).view(np.int64),
                    ngram_counts**-0.5,
                )
            )
    return tuple(map(np.concatenate, zip(*entries, strict=True)))
