"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ne su ta ri vo be du fé gü".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "variant start end spans bytes anchor kept removed size shingle count score label row hash a b id".split()


def generate_text(seed: int, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def create_documents_df(spark, rows: list, num_partitions: int = 3) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as ``doc_id``."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(pairs, num_partitions),
        "doc_id long, text string",
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("mine"))
    )


def apply_column_function(spark, column_function, texts: list) -> list:
    """Apply ``column_function`` to ``texts`` and return the results in input order."""
    rows = (
        with_conflicting_columns(create_documents_df(spark, texts))
        .select("doc_id", column_function("text"))
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]
