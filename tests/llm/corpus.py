"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "north": "ska fjo bryn hal vik tor gud öst".split(),
    "south": "la ma ri to pe ñu ca do".split(),
    "east": "ра ми то ве ку да но ли".split(),
}

# Synthetic edge cases: null or empty text, unusual whitespace, combining marks and mixed scripts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "  two  spaces   and a tab\t\n end ",
    "no\u00a0break \u2003 em\u3000wide \x85 next \x1c sep \u2028 line",
    "it's we'll THEY'RE 12 345.6 !!! ...",
    "nul\x00inside é e\u0301 İ ß 漢字 かな 🙂 👨\u200d👩\u200d👧",
    "<s> </s> <unk> <0x41> <|endoftext|> x<|endoftext|> y",
    " " * 40 + "x" + " " * 15 + "y" + " " * 31,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate sentences of random words built from the syllables of ``lang``."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (index % 9 == 8) for index, word in enumerate(words))


def make_documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Build a documents DataFrame with up to three partitions. IDs count from 0 by default."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*names, "odd. name"))
    )


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect all rows sorted by ID, with nulls first."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is not None, row[id_column] or 0)
    )
