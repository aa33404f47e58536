"""Count words in stored text."""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfline import schemas
from shelfline.plans import words
from shelfline.sources.tables import Table, read_offset_key, read_table, write_tables


def count_words(
    spark: SparkSession, documents: str, output: str
) -> dict[str, DataFrame]:
    """Write ``word_counts``: the frequency of each word in a corpus."""
    documents_df = read_table(spark, documents, schemas.DOCUMENTS)
    return write_tables(output, word_counts=words.word_counts(documents_df, "text"))


def rebuild_count_history(
    spark: SparkSession, lines: str, output: str
) -> dict[str, DataFrame]:
    """Write ``count_updates``: a changelog of each word's running count after every line that contains it."""
    lines_df = read_table(spark, lines, schemas.TEXT_LINES)
    return write_tables(output, count_updates=words.count_updates(lines_df))


def resume_word_counts(
    spark: SparkSession, changelog: str, lines: str, output: str
) -> dict[str, DataFrame]:
    """Recover lost word count state from its changelog, then add the counts from new lines.

    Writes all ``word_counts`` and appends the changed counts to ``changelog`` in the output folder, which may be the
    input changelog itself. The offset in ``lines`` is committed with that append, so a rerun counts only later lines.
    """
    changelog_table = Table(spark, f"{output}/changelog", schemas.COUNT_CHANGELOG)
    changelog_df = read_table(spark, changelog, schemas.COUNT_CHANGELOG)
    if changelog_table.revisions() and PurePosixPath(changelog) != PurePosixPath(
        changelog_table.folder.path
    ):
        changelog_df = changelog_df.union(changelog_table.read())
    offset_key = read_offset_key(lines)
    committed_offsets = {
        changelog_table.note(offset_key),
        Table(spark, changelog, schemas.COUNT_CHANGELOG).note(offset_key),
    } - {None}
    lines_df = read_table(spark, lines, schemas.TEXT_LINES)
    lines_df = (
        lines_df.where(col("seq") > max(committed_offsets))
        if committed_offsets
        else lines_df
    )

    tables = write_tables(
        output, word_counts=words.resume_counts(changelog_df, lines_df)
    )
    end_seq = lines_df.agg(F.max("seq")).first()[0]
    if end_seq is not None or not changelog_table.revisions():
        changed_df = tables["word_counts"].where("new_count > 0")
        updates_df = changed_df.select(
            changelog_df.selectExpr("zeroifnull(max(seq)) + 1").scalar().alias("seq"),
            lines_df.selectExpr("max(ts)").scalar().alias("ts"),
            "word",
            col("count").alias("word_count"),
        )
        # No live counter has ID -1, so none can resume from stale state that is missing these lines.
        changelog_table.append(
            updates_df, notes=lambda: {offset_key: end_seq, "counter": -1}
        )
    return tables | {"changelog": changelog_table.read()}
