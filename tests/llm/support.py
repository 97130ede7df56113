"""Synthetic text and small DataFrames for the corpus tests."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "shé", "vor", "an", "pli", "ßu", "do", "ex")

# Edge cases for text splitting, counting and encoding.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "x",
    "  two  spaces   and a tab\tthen trailing  ",
    "It's 12,345.67 km — isn't it? I'LL say 'tis   'so",
    "no\u00a0break \u00a0and\u3000wide \u3000 spaces \u2028 \x1c \x85 here",
    "e\u0301 and é, İstanbul ΟΔΟΣ Straße ǅ \u0301x",
    "日本語のテキスト 中文 한국어 русский текст 👩\u200d👩\u200d👧 🙂🙂",
    "nul\x00inside \x00 and \ufffd",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>c <|ENDOFTEXT|> <|endof",
    "#*$%&|<> 123 ... ½ ²",
    "a" * 3000,
)

# Names the operators use for their output and intermediate columns.
CLASHING_COLUMNS = "count rows row place slot term score spans kept class_id n_tokens host rule payload key a.b".split()


def generate_text(
    seed: int, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    rng, syllables = random.Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(3)


def collect_sorted_by_id(df: DataFrame) -> list:
    """Collect the rows, sorted by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def get_test_data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
