"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.session import create_small_dataframe

Document = tuple[int | None, str | None]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """row key ids n_tokens n_bytes score predicted length start piece lines dropped locator digest group
    kept component_id n_shingles cell block label host path rule verdict features blocks fingerprint
    _metadata""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    " leading and trailing \t",
    "it's they'll 'twas ''s I'D",
    "Ünï Çödé İ ß 漢字 😀 e\u0301 \u00a0 \u2028 \x85 \x00 \x1c ▁",
    "<|endoftext|> <s></s> x<|endoftext|><|endoftext",
    "line\r\nfeeds\x0b\x0cand   runs",
]


def generate_prose(n_words: int, seed: int = 0) -> str:
    """Generate sentences of random synthetic words."""
    rng = Random(seed)
    syllables = [
        "an",
        "the",
        "ber",
        "ou",
        "ing",
        "ka",
        "mé",
        "st",
        "lo",
        "tion",
        "ri",
        "u",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8)
        for i, word in enumerate(words)
    )


def make_edge_case_documents(*extra_texts: str) -> list[Document]:
    """Return edge-case texts with sequential IDs, plus a duplicate row, a reused ID and two rows with null IDs."""
    rows: list[Document] = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [
        *rows,
        rows[-1],
        (4, "another text of id four"),
        (None, "a text without an id"),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with a null ``lang`` and extra columns with conflicting names."""
    df = create_small_dataframe(
        spark,
        [(*row, None) for row in rows],
        {"doc_id": "bigint", "text": "string", "lang": "string"},
    )
    return with_conflicting_columns(df.coalesce(3))
