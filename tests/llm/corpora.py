"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spendcast.sources.tables import create_small_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc_key text_key row words lines count node segment term data spans part digest rank arc host first".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()
    words = [
        (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if n % 3 == 1
            else "".join(rng.choices(syllables, k=3))
        )
        for n in range(n_words)
    ]
    return " ".join(
        word + "." * (n % 11 == 10) for n, word in enumerate(words)
    ).capitalize()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Éé ÀB İ ß K \x85x",
    "nul\x00byte 😀😀 漢字かな <s> </s> <unk> <0x41>",
    "a\r\nb\r\n\r\na\r\n",
    "la " * 40,
    "x" * 5000,
    generate_text(0, 12_000),
]


def create_corpus(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a corpus DataFrame from `(doc_id, text)` tuples or an equivalent mapping."""
    return create_small_table(
        spark,
        rows.items() if isinstance(rows, Mapping) else rows,
        "doc_id long, text string",
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, Row]:
    rows = df.collect()
    assert len({row[id_col] for row in rows}) == len(rows)
    return {row[id_col]: row for row in rows}


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\n\x0b\x0c\r]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def uses_python_execution(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Arrow|Pandas|ExistingRDD",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )
