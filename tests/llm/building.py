"""Builders for synthetic test corpora."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.tables import SCHEMAS
from foliomill.operators.frames import create_literal_df
from tests.building import number_to_word

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "Ünï 𝔄 漢字\u00a0\u2003 x",
    "a\n\na\n\na",
    "one",
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key label leaks leaks_so_far measures row score shard position virtual_slot first_of_run ids "
    "text_hash stays count words word rank step fitting host rule block marked digest "
    "n_shingles reach stem piece"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions."""
    return create_literal_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or need quoting."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Sample words from a skewed distribution in which a few are common and most are rare."""
    return [number_to_word(int(3000 ** rng.random())) for _ in range(n_words)]


def generate_clean_text(rng: random.Random, n_words: int = 120) -> str:
    """Generate a clean sentence of ``n_words`` words."""
    return " ".join(generate_words(rng, n_words)).capitalize() + "."


def generate_corrupted_text(
    rng: random.Random, variant: int, n_words: int = 120
) -> str:
    """Generate text corrupted with one of three noise patterns, selected by ``variant``."""
    words = generate_words(rng, n_words)
    return ["!! ".join(words).upper(), " | ".join(words), "### ".join(words)][
        variant % 3
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random deletions, substitutions or insertions."""
    result = list(words)
    for position in sorted(rng.sample(range(len(words)), n_edits), reverse=True):
        noise_word = f"x{rng.randrange(10**9)}"
        result[position : position + 1] = rng.choice(
            [[], [noise_word], [noise_word, result[position]]]
        )
    return result


def write_corpus(
    spark: SparkSession, data_dir: Path, tables: Mapping[str, Sequence[tuple]]
) -> str:
    """Write corpus tables to ``data_dir`` as Parquet. Rows may omit trailing columns."""
    for name, rows in tables.items():
        create_literal_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)
