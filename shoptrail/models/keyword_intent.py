"""Predict the intended product category of a search query."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.constants import timestamp_literal
from shoptrail.functions.numbers import max_by_weight
from shoptrail.operators.search import attribute_clicks_to_searches
from shoptrail.primitives.joins import lookup_join
from shoptrail.runtime import materialize

# Pseudocount added to each term's click total to down-weight rare terms.
TERM_SMOOTHING_CLICKS = 5


def predict_keyword_categories(actions: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict a category for each keyword that led to a category click at or after the cutoff.

    Each term votes for categories with its squared share of clicks before the cutoff, so one discriminative
    term outweighs several ambiguous ones. Unseen keywords are classified by their known terms, and keywords
    with no known terms fall back to the most clicked category.
    """
    examples = materialize(
        attribute_clicks_to_searches(actions)
        .filter(F.col("click_category_id").isNotNull())
        .withColumn("past", F.col("action_time") < timestamp_literal(cutoff))
        .groupBy("keyword", F.col("click_category_id").alias("category"), "past")
        .agg(F.sum("clicks").alias("clicks"))
    )
    train_df = examples.filter("past")
    test_df = (
        examples.filter(~F.col("past"))
        .groupBy("keyword")
        .agg(F.sum("clicks").alias("examples"))
    )
    category_clicks = train_df.groupBy("category").agg(F.sum("clicks").alias("clicks"))
    top_category = category_clicks.agg(
        max_by_weight("category", F.col("clicks"))
    ).first()[0]

    term = F.explode(tokenize_keyword(F.col("keyword"))).alias("term")
    term_clicks = (
        train_df.select("*", term)
        .groupBy("term", "category")
        .agg(F.sum("clicks").alias("clicks"))
    )
    term_totals = term_clicks.groupBy("term").agg(F.sum("clicks").alias("total"))
    vote = F.pow(F.col("clicks") / (F.col("total") + TERM_SMOOTHING_CLICKS), 2)
    predictions = (
        lookup_join(
            test_df.select("keyword", term),
            term_clicks.join(term_totals, "term"),
            "term",
        )
        .groupBy("keyword", "category")
        .agg(F.sum(vote.cast("decimal(18, 15)")).alias("votes"))
        .groupBy("keyword")
        .agg(max_by_weight("category", F.col("votes")).alias("category"))
    )
    return test_df.join(predictions, "keyword", "left").select(
        "keyword",
        "examples",
        F.coalesce("category", F.lit(top_category)).alias("predicted_category"),
    )


def tokenize_keyword(keyword: Column) -> Column:
    """Return a keyword's distinct terms: its lowercase words and the normalized phrase formed by joining them."""
    words = F.regexp_extract_all(F.lower(keyword), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(F.array_append(words, F.array_join(words, " ")))
