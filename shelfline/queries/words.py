"""Batch and streaming word count queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs import words as jobs
from shelfline.operators.reductions import compact
from shelfline.queries.logs import CURRENT_COUNTS_SQL
from shelfline.queries.running import run_job, run_ordered_stream, run_stream
from shelfline.sources.dataset import load
from shelfline.streaming import words as live


def _build_tokenize_sql(table: str, text_col: str) -> str:
    """Build a subquery with one row per word. Replace U+0130 first, as DuckDB lowercases it without a combining dot."""
    return rf"""(
  SELECT *, unnest(regexp_extract_all(folded, '\w+') || if(regexp_matches(folded, '^(\W+\w|$)'), [''], [])) AS word
  FROM (SELECT *, lower(replace({text_col}, chr(304), 'i' || chr(775))) AS folded FROM {table}))"""


_LINE_WORDS_SQL = _build_tokenize_sql("text_lines", "line")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return run_job(jobs.count_words, spark, data_dir, "documents")["word_counts"]


DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count FROM {_build_tokenize_sql("documents", "text")} GROUP BY word
"""


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count and return the latest published count for each word."""
    job = run_stream(live.start_word_counts, spark, data_dir, "text_lines")
    return live.published_word_counts(spark, job.output)


def stream_word_count_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming word count and read the counts from its state store."""
    job = run_stream(live.start_word_counts, spark, data_dir, "text_lines")
    return live.counter_state(spark, job.output)


LINE_WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS count FROM {_LINE_WORDS_SQL} GROUP BY word"
)


def word_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running total after every line that contains it."""
    updates_df = run_job(jobs.rebuild_count_history, spark, data_dir, "text_lines")[
        "count_updates"
    ]
    return updates_df.select("seq", "word", "added", "count")


WORD_COUNT_UPDATES_SQL = f"""
SELECT seq, word, count(*) AS added, (sum(count(*)) OVER (PARTITION BY word ORDER BY seq))::BIGINT AS count
FROM {_LINE_WORDS_SQL} GROUP BY seq, word
"""


def word_counts_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore word counts from the changelog and add the counts from the text stream."""
    return run_job(
        jobs.resume_word_counts, spark, data_dir, "count_changelog", "text_lines"
    )["word_counts"]


RESUMED_WORD_COUNTS_SQL = f"""
SELECT word, coalesce(word_count, 0) AS restored_count, coalesce(fresh.count, 0) AS new_count,
       restored_count + new_count AS count
FROM ({CURRENT_COUNTS_SQL}) FULL JOIN ({LINE_WORD_COUNTS_SQL}) fresh USING (word)
"""


def stream_word_counts_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog's counts after resuming the stream from it; ``kept_seq`` marks unchanged records."""
    job = run_ordered_stream(
        live.start_restored_word_counts,
        spark,
        data_dir,
        "text_lines",
        "count_changelog",
    )
    latest_df = compact(job.tables["changelog"].read().drop("ts"), "word", "word_count")
    latest_df = latest_df.withColumn(
        "old_end",
        load(spark, data_dir, "count_changelog").selectExpr("max(seq)").scalar(),
    )
    return latest_df.selectExpr(
        "word", "word_count AS count", "if(seq <= old_end, seq, NULL) AS kept_seq"
    )


RESTORED_WORD_COUNTS_SQL = f"""
SELECT word, coalesce(word_count, 0) + coalesce(fresh.count, 0) AS count, if(fresh.count IS NULL, seq, NULL) AS kept_seq
FROM ({CURRENT_COUNTS_SQL}) FULL JOIN ({LINE_WORD_COUNTS_SQL}) fresh USING (word)
"""


def stream_daily_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words for each date."""
    job = run_stream(live.start_daily_top_words, spark, data_dir, "text_lines", size=20)
    return job.tables["top_words"].read()


DAILY_TOP_WORDS_SQL = f"""
SELECT line_date, row_number() OVER (PARTITION BY line_date ORDER BY count DESC, word)::INT AS word_rank,
       word, count
FROM (SELECT ts::DATE AS line_date, word, count(*) AS count FROM {_LINE_WORDS_SQL} WHERE word <> '' GROUP BY ALL)
QUALIFY word_rank <= 20
"""


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the text stream, using a sketch with 5,000 counters."""
    job = run_stream(
        live.start_frequent_words, spark, data_dir, "text_lines", counters=5_000
    )
    return live.frequent_words(spark, job.output, min_share=0.001)
