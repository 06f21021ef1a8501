"""DataFrame helpers and synthetic text generators for the text operator tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sparseatoms.plans.arrow import report_table

SYLLABLES = {
    "aa": "ka ko ki ta to mi mu na ri su".split(),
    "bb": "sch ung ber ach ein keit lich ver ge ü".split(),
    "cc": "ла ко ни ст ов ра ме пр ть жи".split(),
}

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def words(seed: object, n_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[lang]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def make_prose(seed: object, n_words: int, lang: str = "aa") -> str:
    return " ".join(words(seed, n_words, lang)) + "."


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return report_table(spark, enumerate(texts), "doc_id bigint, text string")


def embeddings(spark: SparkSession, vectors: Iterable[list | None]) -> DataFrame:
    return report_table(spark, enumerate(vectors), EMBEDDINGS_SCHEMA)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's column names, plus one that needs quoting."""
    return df.select("*", *(lit("other").alias(name) for name in (*names, "odd.name")))
