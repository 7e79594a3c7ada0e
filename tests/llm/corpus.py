"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = """
    salt row_key dropped copy copies cell plan size doc words hash lowered found fingerprint root measured failure_bits
    kept n_lines spans candidates licences category layout outline block start position length
""".split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of random words mixed with English stop words, deterministically for a given seed."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices("bcdfgklmnprstaeiou", k=rng.randint(4, 8)))
        for _ in range(n_words)
    )
    words = [
        rng.choice(["the", "of", "and"]) if i % 5 == 0 else word
        for i, word in enumerate(random_words)
    ]
    return " ".join(word + "." * (i % 12 == 11) for i, word in enumerate(words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two WORDS",
    "ÉCOLE école İi ß 😀 日本語 no break\x1cthere, é.",
    "  padded line of text \r\nPADDED LINE OF TEXT\nshort\nshort\n\npadded line of text",
    "Padded line of text\nshort\nÉléphant rose\n123456789\n1234567890",
    "éléphant rose\n123456789\n1234567890\n",
    "a b c a b c d a a a a",
    prose(1, 60_000),
]


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    """Build a documents DataFrame from `texts` and extra string columns, numbered from 0 unless `ids` is given."""
    string_arrays = {
        name: pa.array(values, pa.string())
        for name, values in ({"text": texts} | columns).items()
    }
    table = pa.table(
        {"doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())}
        | string_arrays
    )
    return spark.createDataFrame(table).coalesce(2)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters A-Z."""
    return text.encode().lower().decode()


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
