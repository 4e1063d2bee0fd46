"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import itertools
import random
import string
from collections.abc import Callable, Hashable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's  ÀÉÎ, naïve.  İstanbul's ΣΊΣΥΦΟΣ.,   \n\n 12,345.6 é ́ \x1c",
    "日本語の文章😀😀 a\x00b <|endoftext|> end. ",
]
# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "serial",
    "node",
    "root",
    "lot",
    "word",
    "count",
    "document",
    "lines",
    "block",
    "a.b",
)


def generate_text(
    num_words: int, seed: Hashable, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate deterministic random words. Different seeds produce unrelated texts."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return the text with the words at the given positions replaced."""
    return " ".join(
        f"new{mark}{position}" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def table(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame coalesced to three partitions."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_conflicting_columns(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and any extra columns, each holding its own name as a literal."""
    return docs_df.select(
        "*", *(lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without Spark."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def find_connected_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the smallest index in its connected component, by brute-force pairwise comparison."""
    labels = list(range(len(items)))
    for i, j in itertools.combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
