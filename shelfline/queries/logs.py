"""Queries for log inspection and replay, and changelog upserts and compaction."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.logs import backfill_log, compact_changelog
from shelfline.plans import logs
from shelfline.queries.running import run_job, run_stream
from shelfline.sources.dataset import load
from shelfline.streaming.logs import start_changelog_mirror

_TIMESTAMPED_LOGS = ("sale_log", "delivery_log", "text_lines")


def stream_changelog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changelog stream into a table and return its current state."""
    job = run_stream(start_changelog_mirror, spark, data_dir, "count_changelog")
    return job.tables["current_counts"].read().select("word", "word_count", "seq", "ts")


CURRENT_COUNTS_SQL = """
SELECT word, word_count, seq, ts FROM count_changelog WHERE word IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY word) AND word_count IS NOT NULL
"""


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each word, excluding deleted words."""
    compacted_df = run_job(compact_changelog, spark, data_dir, "count_changelog")[
        "changelog"
    ]
    return compacted_df.select("word", "word_count", "seq")


COMPACTED_CHANGELOG_SQL = f"SELECT word, word_count, seq FROM ({CURRENT_COUNTS_SQL})"


def log_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 sales in log order."""
    return logs.head(load(spark, data_dir, "sale_log"), 1_000)


LOG_HEAD_SQL = "SELECT row_number() OVER (ORDER BY seq) AS read_position, * FROM sale_log ORDER BY seq LIMIT 1000"


def log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill orders into a new keyed log and read them back."""
    return run_job(backfill_log, spark, data_dir, "delivery_log")["log"].selectExpr(
        "offset AS log_offset",
        "value.seq AS source_seq",
        "key AS record_key",
        "timestamp AS timestamp_ms",
        "value.shop_id",
        "value.product_id",
        "int(value.quantity) AS quantity",
    )


REPLAYED_LOG_SQL = """
SELECT row_number() OVER (ORDER BY seq) - 1 AS log_offset, seq AS source_seq, id AS record_key,
       floor(epoch_us(ts) / 1000)::BIGINT AS timestamp_ms, shop_id, product_id, quantity
FROM delivery_log
"""


def log_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event-time lateness in the sales, order and text logs."""
    return logs.compute_lateness_profile(
        {name: load(spark, data_dir, name) for name in _TIMESTAMPED_LOGS}
    )


_LATENESS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS log_name, epoch_us(max(ts) OVER (ORDER BY seq)) - epoch_us(ts) AS us FROM {name}"
    for name in _TIMESTAMPED_LOGS
)

LATENESS_PROFILE_SQL = f"""
SELECT log_name,
       CASE WHEN us = 0 THEN 'on_time' WHEN us <= 60e6 THEN 'minute' WHEN us <= 300e6 THEN 'five_minutes'
            WHEN us <= 3600e6 THEN 'hour' WHEN us <= 86400e6 THEN 'day' ELSE 'longer' END AS band,
       count(*) AS record_count, max(us) AS max_lateness_us
FROM ({_LATENESS_SQL}) GROUP BY ALL
"""
