"""Word-based language identification with character n-gram backoff (HeLI; Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is scored by the
mean over its longest n-grams known in any language. A language gets a fixed penalty for each unseen word or n-gram.
Scores are stored relative to that penalty, so the model is sparse: unseen terms need no rows.

The model is two tables containing every word and n-gram in the training texts. They are joined, never collected.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.arrays import python_values
from shoptrail.llm.tables import freeing_shuffles
from shoptrail.llm.term_sums import FREQUENT_TERMS, count_terms, sum_over_terms
from shoptrail.llm.words import Words
from shoptrail.runtime import materialize, materialize_with_cleanup

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# An unseen term is treated as this many times rarer than a single occurrence in the largest language.
UNSEEN_DISCOUNT = 5.0
# Longer runs of letters, as in scripts without spaces, are split into multiple words.
MAX_WORD_LENGTH = 32


@dataclass(frozen=True)
class LanguageModel:
    """``words`` and ``ngrams`` hold a weight (``value``) per ``term`` and ``slot`` (an index into ``languages``)."""

    languages: tuple[str, ...]
    words: DataFrame
    ngrams: DataFrame

    @classmethod
    @freeing_shuffles()
    def train(cls, labelled: DataFrame) -> LanguageModel:
        """Train on the word counts of all rows with non-null ``text`` and ``lang``. Rows are not deduplicated."""
        labelled = labelled.select("text", "lang").dropna()
        languages = tuple(
            sorted(row.lang for row in labelled.select("lang").distinct().collect())
        )
        language_index = (
            F.array_position(
                F.lit(list(languages)).cast("array<string>"), F.col("lang")
            )
            - 1
        )
        words = materialize(
            count_terms(
                labelled.withColumn("slot", language_index), _tokenize_letter_runs
            )
        )
        ngrams = _explode_ngrams(words, range(1, MAX_NGRAM_LENGTH + 1)).groupBy(
            F.col("ngram").alias("term"), "n", "slot"
        )
        ngrams = materialize(ngrams.agg(F.sum("count").alias("count")))
        return cls(
            languages,
            _compute_term_weights(words.withColumn("n", F.lit(0))),
            _compute_term_weights(ngrams),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`. Fails if the model was only partially written."""
        (metadata,) = spark.read.parquet(f"{path}/languages").collect()
        words, ngrams = (
            spark.read.parquet(f"{path}/{name}") for name in ("words", "ngrams")
        )
        return cls(tuple(metadata.languages), words, ngrams)

    def save(self, path: str) -> None:
        """Write the model to a new directory, so later runs can skip a full scan of the labelled texts."""
        self.words.write.parquet(f"{path}/words")
        self.ngrams.write.parquet(f"{path}/ngrams")
        languages = F.lit(list(self.languages)).cast("array<string>").alias("languages")
        self.words.sparkSession.range(1, numPartitions=1).select(
            languages
        ).write.parquet(f"{path}/languages")

    @freeing_shuffles()
    def score_words(self, words: DataFrame) -> DataFrame:
        """Return the ``value`` per ``slot`` for each distinct ``term``, backing off to n-grams for OOV words."""
        word_scores = materialize(words.join(self.words, "term", "left"))
        oov_words = word_scores.filter(F.col("slot").isNull()).select("term")
        longest_ngram_scores = materialize(
            self._back_off(oov_words, [MAX_NGRAM_LENGTH])
        )
        shorter_ngram_scores = self._back_off(
            oov_words.join(longest_ngram_scores, "term", "left_anti"),
            range(1, MAX_NGRAM_LENGTH),
        )
        return (
            word_scores.dropna()
            .unionByName(longest_ngram_scores)
            .unionByName(shorter_ngram_scores)
        )

    def _back_off(self, words: DataFrame, lengths: Iterable[int]) -> DataFrame:
        """Score each word using the longest of ``lengths`` for which it has a known n-gram."""
        ngram_scores = (
            _explode_ngrams(words, lengths)
            .join(self.ngrams.withColumnRenamed("term", "ngram"), "ngram")
            .groupBy("term", "n", "slot")
            .agg(
                F.sum("value").alias("total"),
                F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"),
            )
        )
        known_ngram_count = F.bit_count(
            F.bit_or("places").over(Window.partitionBy("term"))
        )
        return (
            ngram_scores.withColumn(
                "longest", F.max("n").over(Window.partitionBy("term"))
            )
            .filter("n = longest")
            .select("term", "slot", (F.col("total") / known_ngram_count).alias("value"))
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, frequent_terms: int = FREQUENT_TERMS
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a confidence ``score`` from 0 to 1 for every row, including duplicates.

    Predictions depend only on ``text``, and ties go to the language that sorts first. Texts that are null or have no
    letters get ``und`` with a score of 0, as do all texts if the model was trained on an empty dataset.
    """
    languages = list(model.languages) or [UNDETERMINED]
    scored = sum_over_terms(
        documents,
        _tokenize_letter_runs,
        model.score_words,
        len(languages),
        frequent_terms,
    )
    best_score = F.col("best")
    is_classifiable = (F.col("n_terms") > 0) & F.lit(bool(model.languages))
    best_language = F.lit(languages)[F.array_position("sums", best_score) - 1]
    # Words in a text are far from independent, so evidence is assumed to grow with the square root of the word count.
    softmax_denominator = F.aggregate(
        "sums",
        F.lit(0.0),
        lambda acc, score: acc + F.exp((score - best_score) / F.sqrt("n_terms")),
    )
    return (
        scored.withColumn("sums", F.transform("sums", lambda score: F.round(score, 6)))
        .withColumn("best", F.array_max("sums"))
        .select(
            "doc_id",
            F.when(is_classifiable, best_language)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(is_classifiable, 1 / softmax_denominator)
            .otherwise(0.0)
            .alias("score"),
        )
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: all trained languages) with at least ``min_score``.

    Rows with a null id are dropped. Rows that share an id are all kept, or all dropped if any of them is rejected.
    """
    is_accepted = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted &= F.col("score") >= min_score
    rejected = materialize_with_cleanup(
        lambda: identify_languages(documents, model)
        .filter(~is_accepted)
        .select("doc_id")
    )
    docs_with_id = documents.filter(F.col("doc_id").isNotNull())
    return docs_with_id.join(
        rejected, docs_with_id["doc_id"] == rejected["doc_id"], "left_anti"
    )


def _tokenize_letter_runs(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase runs of letters and their combining marks."""
    normalized = [
        unicodedata.normalize("NFC", text or "") for text in python_values(texts)
    ]
    tokens = Words.split(pc.utf8_lower(pa.array(normalized, pa.string())))
    chunked = pc.replace_substring_regex(
        tokens.distinct, f".{{{MAX_WORD_LENGTH}}}", r"\0 "
    )
    return tokens.replace(
        Words.of_pieces(pc.split_pattern_regex(chunked, r"(?:^\pM|[^\pL\pM])\PL*"))
    )


def _explode_ngrams(words: DataFrame, lengths: Iterable[int]) -> DataFrame:
    """Explode each space-padded ``term`` into one row per ``ngram``, with its length ``n`` and position ``place``.

    The space unigram is excluded; otherwise any unknown script would favour the language with the shortest words.
    """
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    return (
        words.withColumns({"padded": padded, "size": F.length(padded)})
        .withColumn("n", F.explode(F.lit(list(lengths))))
        .filter("n <= size")
        .withColumn(
            "place", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("n") + 1))
        )
        .select(
            *words.columns,
            "n",
            "place",
            F.substring("padded", F.col("place"), F.col("n")).alias("ngram"),
        )
        .filter(F.col("ngram") != " ")
    )


def _compute_term_weights(counts: DataFrame) -> DataFrame:
    """Convert each ``count`` to a log frequency within its language and ``n``, relative to the unseen-term penalty."""
    totals = counts.groupBy("n", "slot").agg(F.sum("count").alias("total"))
    scale = (
        UNSEEN_DISCOUNT
        * F.max("total").over(Window.partitionBy(F.col("n")))
        / F.col("total")
    )
    # Small enough to broadcast: one row per language and n-gram length.
    scales = F.broadcast(materialize(totals.select("n", "slot", scale.alias("scale"))))
    weight = F.log(F.col("count") * F.col("scale"))
    return counts.join(scales, ["n", "slot"]).select(
        "term", "slot", weight.alias("value")
    )
