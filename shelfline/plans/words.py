"""Compute word counts over free text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, explode, expr

from shelfline.functions.text import words
from shelfline.operators.evaluation import repartition_small_input
from shelfline.operators.reductions import compact, top_per_key
from shelfline.operators.sequenced import Sequenced, total
from shelfline.sources.scratch import materialize


def word_counts(df: DataFrame, text_col: str, *group_cols: Column | str) -> DataFrame:
    """Count occurrences of each word in ``text_col``, grouped by ``group_cols``. Supports streaming input."""
    occurrences = repartition_small_input(df).select(
        *group_cols, explode(words(text_col)).alias("word")
    )
    return occurrences.groupBy(occurrences.columns).count()


def count_updates(lines: DataFrame) -> DataFrame:
    """Return the full word count history: the increment (``added``) and running ``count`` per line and word."""
    counts_per_line = materialize(
        word_counts(lines, "line", "seq").withColumnRenamed("count", "added")
    )
    return (
        Sequenced.of(counts_per_line, ["word"], ["seq"])
        .running(count=total("added"))
        .result()
    )


def resume_counts(changelog: DataFrame, lines: DataFrame) -> DataFrame:
    """Restore word counts from the changelog and add the counts from new lines."""
    return (
        compact(changelog.select("seq", "word", "word_count"), "word", "word_count")
        .join(word_counts(lines, "line"), "word", "full")
        .selectExpr(
            "word",
            "zeroifnull(word_count) AS restored_count",
            "zeroifnull(count) AS new_count",
        )
        .withColumn("count", expr("restored_count + new_count"))
    )


def daily_top_words(daily_counts: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent words per ``line_date``, breaking ties lexicographically."""
    top_words = top_per_key(
        daily_counts, ["line_date"], [desc("count"), "word"], size, "word_rank"
    )
    return top_words.select("line_date", "word_rank", "word", "count")
