"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
ITEMS_SCHEMA = {"item_id": "bigint", "text": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "sto",
    "ü",
    "ña",
    "the",
    "qui",
    "bor",
    "ex",
    "dal",
)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENTS_SCHEMA)


def generate_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(generate_words(rng, count))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly replace, delete or insert ``num_edits`` words in ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        i, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (1, 0), (0, 1)]
        )
        words[i : i + num_deleted] = generate_words(rng, num_inserted)
    return " ".join(words)


def with_edge_case_rows(texts: list[str], seed: int = 0) -> list[tuple]:
    """Assign random IDs to the texts and append null, empty, duplicate and other edge-case rows."""
    rng = random.Random(seed)
    ids = rng.sample(range(-50, 10 * len(texts)), len(texts))
    duplicate_text = prose(rng, 70)
    return [
        *zip(ids, texts),
        (2**62, None),
        (2**62 + 1, ""),
        (2**62 + 2, " \t\r\n\x0b\x0c"),
        (2**62 + 3, "ÄB ab\x00AB ab \U0001f600 " + "x" * 300),
        (2**62 + 4, duplicate_text),
        (2**62 + 4, duplicate_text),
        (2**62 + 4, prose(rng, 9)),
        (None, texts[0]),
        (None, None),
    ]


def sort_by_doc_id(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0]))


def tokenize_words(
    text: str | None, lower: bool = False, pattern: str = r"[^ \t-\r]+"
) -> list[str]:
    return re.findall(
        pattern, (text or "").encode().lower().decode() if lower else text or ""
    )


def word_ngrams(words: list[str], n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
