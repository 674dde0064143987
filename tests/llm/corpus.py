"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lauter.control import create_small_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "two words are\x0bfour\x1fwords",
    "\x00 \x00\x00 nul",
    "naïve café 日本語 🙂 " * 5,
    "x" * 70_000,
    "again " * 3_000,
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "a b block bucket component count end group id kept owner part rank rate score shard size "
    "slot spans start weight _salt"
).split()


def words_of(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), 10**6
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns to catch name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string")
    return with_conflicting_columns(df.repartition(partitions))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


SYLLABLES = {
    "aa": "ka ki ku ta ti na ni ma".split(),
    "bb": "sch ung ber ein öl ma keit zu".split(),
    "cc": "ло ми да ре ну ста ков ще".split(),
}


def generate_language_text(rng: random.Random, language: str, n_words: int) -> str:
    """Generate `n_words` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
