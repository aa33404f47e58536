"""Synthetic documents for testing the corpus operators."""

import random

from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Disable Hypothesis timing checks so that examples do not fail when Spark puts the machine under load.
slow_test_settings = settings(
    deadline=None, suppress_health_check=[HealthCheck.too_slow]
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    *(
        "key",
        "_key",
        "row",
        "node",
        "count",
        "spans",
        "score",
        "path",
        "host",
        "size",
        "shard",
        "content",
        "payload",
    ),
    *(
        "position",
        "digest",
        "window",
        "features",
        "label",
        "token_ids",
        "pii_spans",
        "document",
        "odd name.x",
    ),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(2)
    )


def generate_text(
    seed: int, num_words: int, syllables: str = "ba do ki lu me no pa ri so tu ve wa"
) -> str:
    """Generate reproducible text from random words of one to four syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
