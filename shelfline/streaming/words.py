"""Count the words in a text stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    desc,
    explode,
    expr,
    lit,
    zeroifnull,
)

from shelfline import schemas
from shelfline.functions.text import words
from shelfline.functions.times import to_utc
from shelfline.operators.reductions import compact
from shelfline.plans.words import daily_top_words, word_counts
from shelfline.sources.scratch import cached
from shelfline.sources.tables import (
    Table,
    next_revision_number,
    read_offset_key,
    read_table,
)
from shelfline.streaming.runtime import LIVE, LiveJob, Pace, read_state

_COUNTER_JOB_NAME = "word_counts"
_RANKING_SCHEMA = "line_date date, word_rank int, word string, count bigint"

# The row with a null word holds the total word count. ``undercount`` is the maximum underestimate of any count.
_SUMMARY_SCHEMA = "word string, count bigint, undercount bigint"


def start_word_counts(
    spark: SparkSession, lines: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Maintain a running count per word and publish updated counts to ``changelog``, keyed by word.

    All counts from one micro-batch share a log position. Progress reports show the number of ``lines`` read and
    counts ``published``; to inspect the records themselves, use ``start_watching`` on either log.
    """
    job = LiveJob(spark, _COUNTER_JOB_NAME, output, pace)
    changelog = job.table("changelog", schemas.COUNT_CHANGELOG)
    return _publish_counts(
        job,
        word_counts(job.follow("lines", lines, schemas.TEXT_LINES), "line"),
        changelog,
    )


def start_restored_word_counts(
    spark: SparkSession, lines: str, changelog: str, output: str, pace: Pace = LIVE
) -> LiveJob:
    """Restore a word counter's lost state from its ``changelog`` and resume publishing to that changelog.

    Plain Parquet files cannot be appended to, so they are copied to ``changelog`` in the output directory and new
    counts are appended there. Lines up to the offset recorded in the changelog for this same source are skipped.
    Once restored, the job resumes from its checkpoint as usual.
    """
    job = LiveJob(spark, _COUNTER_JOB_NAME, output, pace)
    changelog_table = Table(spark, changelog, schemas.COUNT_CHANGELOG).checked()
    if not changelog_table.revisions():
        parquet_source = changelog_table
        changelog_table = Table(spark, f"{output}/changelog", schemas.COUNT_CHANGELOG)
        changelog_table.replace(parquet_source.read(), 0)
    job.tables["changelog"] = changelog_table

    # Store the restored counts in the checkpoint directory so that neither outlives the other.
    restored_table = Table(
        spark, (job.checkpoint / "restored").path, "word string, word_count bigint"
    )
    if not restored_table.revisions():
        if (job.checkpoint / "offsets").exists():
            raise ValueError(
                f"the counter in {output} still has its state; start it as it is, or choose a new folder"
            )
        restore_metadata = {
            "first_revision": max(
                [next_revision_number(changelog_table.folder), *job.journal.revisions()]
            ),
            "last_seq": changelog_table.read()
            .selectExpr("zeroifnull(max(seq))")
            .first()[0],
        }
        latest_counts = compact(changelog_table.read().drop("ts"), "word", "word_count")
        restored_table.append(
            latest_counts,
            position=changelog_table.note(read_offset_key(lines)),
            notes=restore_metadata.copy,
        )
    job.journal.first_revision, last_counted_seq = (
        restored_table.note("first_revision"),
        restored_table.position(),
    )

    # The restored counts are loaded into state once, as a second input to the first micro-batch.
    line_stream = job.follow("lines", lines, schemas.TEXT_LINES)
    line_stream = (
        line_stream
        if last_counted_seq is None
        else line_stream.where(col("seq") > last_counted_seq)
    )
    occurrences = line_stream.select(
        explode(words("line")).alias("word"), lit(1).alias("added")
    )
    combined_stream = occurrences.unionByName(
        restored_table.follow(), allowMissingColumns=True
    )
    totals = combined_stream.groupBy("word").agg(
        expr("count(added) AS added"), expr("sum(word_count) AS restored")
    )
    updated_counts = totals.where("added > 0").selectExpr(
        "word", "added + zeroifnull(restored) AS count"
    )
    return _publish_counts(
        job, updated_counts, changelog_table, restored_table.note("last_seq")
    )


def _publish_counts(
    job: LiveJob, counts: DataFrame, changelog: Table, after_seq: int = 0
) -> LiveJob:
    counter_id = job.journal.first_revision
    for latest_revision in changelog.revisions()[-1:]:
        if (
            latest_revision.number >= counter_id
            and changelog.notes_of(latest_revision).get("counter") != counter_id
        ):
            raise ValueError(
                f"another counter has continued {changelog.folder.path}; restore from it in a new folder"
            )

    def write_batch(updated_counts: DataFrame, revision: int) -> None:
        def build_metadata() -> dict[str, int | None]:
            lines_path = job.sources["lines"].folder.path
            return {
                "counter": counter_id,
                read_offset_key(lines_path): job.reached("lines", revision),
            }

        now = to_utc(current_timestamp())
        records = updated_counts.withColumns(
            {"seq": lit(after_seq + revision), "ts": now, "word_count": col("count")}
        )
        changelog.append(records, revision, notes=build_metadata)

    return job.start(
        counts.observe("published", count("*").alias("records")),
        write_batch,
        "update",
        single_pass=True,
    )


def published_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest published count for each word."""
    changelog = read_table(spark, f"{output}/changelog", schemas.COUNT_CHANGELOG).drop(
        "ts"
    )
    return compact(changelog, "word", "word_count").selectExpr(
        "word", "word_count AS count"
    )


def counter_state(spark: SparkSession, output: str) -> DataFrame:
    """Return the word counts in the job's state store. Safe while the job runs."""
    state_df = read_state(spark, output, _COUNTER_JOB_NAME).select(
        "key.word", "value.*"
    )
    # A restored job stores the restored count (``sum``) separately from the count of new occurrences.
    restored_count = zeroifnull("sum") if "sum" in state_df.columns else lit(0)
    return state_df.select("word", (col("count") + restored_count).alias("count"))


def start_daily_top_words(
    spark: SparkSession, lines: str, output: str, size: int = 20, pace: Pace = LIVE
) -> LiveJob:
    """Maintain the ``top_words`` for each date. Lines are counted by event date, however late they arrive."""
    job = LiveJob(spark, "daily_top_words", output, pace)
    ranking_table = job.keyed_table(
        "top_words", _RANKING_SCHEMA, ["line_date", "word_rank"]
    )

    def write_batch(updated_counts: DataFrame, revision: int) -> None:
        # Counts only increase, so the only candidates are the previous top words and the updated words.
        previous_top_words = ranking_table.read(
            before=revision, matching=updated_counts.select("line_date")
        )
        candidates = previous_top_words.unionByName(
            daily_top_words(updated_counts, size)
        ).groupBy("line_date", "word")
        ranking_table.upsert(
            daily_top_words(candidates.agg(F.max("count").alias("count")), size),
            revision,
        )

    line_stream = job.follow("lines", lines, schemas.TEXT_LINES)
    counts = word_counts(line_stream, "line", expr("date(ts) AS line_date")).where(
        "word != ''"
    )
    return job.start(counts, write_batch, "update")


def start_frequent_words(
    spark: SparkSession,
    lines: str,
    output: str,
    counters: int = 5_000,
    pace: Pace = LIVE,
) -> LiveJob:
    """Track frequent words in a ``word_summary`` of at most ``counters`` words, regardless of vocabulary size.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012). Counts are never overestimated, and are
    underestimated by at most the total word count divided by ``counters + 1``.
    """
    job = LiveJob(spark, "frequent_words", output, pace)
    summary_table = job.table("word_summary", _SUMMARY_SCHEMA)

    def write_batch(batch_df: DataFrame, revision: int) -> None:
        previous_summary = summary_table.read(before=revision)
        batch_counts = word_counts(batch_df, "line").selectExpr(
            "explode(array(word, NULL)) AS word", "count"
        )
        combined_counts = batch_counts.unionByName(previous_summary.drop("undercount"))
        with cached(
            combined_counts.groupBy("word").agg(F.sum("count").alias("count"))
        ) as merged_counts:
            cutoff_row = (
                merged_counts.where("word IS NOT NULL")
                .orderBy(desc("count"))
                .offset(counters)
                .first()
            )
            decrement = cutoff_row["count"] if cutoff_row else 0
            pruned_counts = merged_counts.selectExpr(
                "word", f"count - nvl2(word, {decrement}, 0) AS count"
            ).where("count > 0")
            undercount = previous_summary.selectExpr(
                f"zeroifnull(max(undercount)) + {decrement}"
            ).scalar()
            summary_table.replace(
                pruned_counts.withColumn("undercount", undercount), revision
            )

    return job.start(job.follow("lines", lines, schemas.TEXT_LINES), write_batch)


def frequent_words(
    spark: SparkSession, output: str, min_share: float = 0.001
) -> DataFrame:
    """Return the words in the summary that may account for at least ``min_share`` of the total word count.

    Filtering on each count's upper bound retains every word in the summary that truly meets the threshold.
    """
    summary_df = read_table(spark, f"{output}/word_summary", _SUMMARY_SCHEMA)
    return (
        summary_df.withColumn(
            "total_words", summary_df.where("word IS NULL").select("count").scalar()
        )
        .where(f"word IS NOT NULL AND count + undercount >= {min_share} * total_words")
        .selectExpr(
            "word", "count + undercount DIV 2 AS estimated_count", "total_words"
        )
    )
