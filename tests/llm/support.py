"""Synthetic text and edge-case DataFrames for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import literal_frame

SYLLABLES = {
    "aa": "ka lo mi nu ta ri so pe".split(),
    "bb": "sch ung ber eit ach zen für die".split(),
    "cc": "ção lha nho ões ã qué ía ve".split(),
}
FUNCTION_WORDS = {
    "aa": ["na", "to", "ki"],
    "bb": ["der", "und", "zu"],
    "cc": ["de", "o", "em"],
}

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "words shingle hash item size node component digest block spans pool host path rule blob "
    "found secrets shape blocks count kept score start length suffix n_urls"
).split()


def generate_text(seed: object, num_words: int, lang: str = "aa") -> str:
    """Generate deterministic synthetic text in which about 25% of words are function words."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(FUNCTION_WORDS[lang])
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def mutate_text(text: str, num_edits: int, seed: object) -> str:
    """Replace `num_edits` randomly chosen words in `text` with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace only."""
    return [word.decode() for word in (text or "").encode().split()]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, language) tuples.

    Adds columns that collide with internal column names, which operators must tolerate.
    """
    rows_with_lang = [(*row, "aa")[:3] for row in rows]
    df = literal_frame(spark, rows_with_lang, "doc_id bigint, text string, lang string")
    return with_clashing_columns(df).coalesce(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(INTERNAL_COLUMN_NAMES, F.lit("in the way")))
