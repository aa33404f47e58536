"""Build truck batches, picking lists and manifests from a recorded order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from shelfline import schemas
from shelfline.functions import times
from shelfline.operators.sequenced import with_row_number
from shelfline.plans import frames as wire
from shelfline.plans.depot import manifests, picking_list
from shelfline.plans.dispatch import (
    PERIOD_SECONDS,
    to_batch_log,
    build_batch_records,
    assign_periods,
)
from shelfline.sources.folders import Folder
from shelfline.sources.tables import (
    Table,
    append_to_logs,
    publish_next_revision,
    read_table,
    write_tables,
)


def batch_orders(
    spark: SparkSession, orders: str, output: str, period_seconds: int = PERIOD_SECONDS
) -> dict[str, DataFrame]:
    """Append one record per shop and period to ``dispatches``, with its orders as line items in log order.

    Dispatched batches are immutable. A rerun processes only undispatched orders and puts them in new batches.
    """
    dispatch_table = Table(spark, f"{output}/dispatches", schemas.DISPATCHES)
    pending_df = read_table(spark, orders, schemas.ORDERS)
    if dispatch_table.revisions():
        dispatched_df = dispatch_table.read()
        if dispatched_df.where(
            col("period_end") != col("period_start") + times.seconds(period_seconds)
        ).head():
            raise ValueError(
                f"{dispatch_table.folder.path} holds batches of another period"
            )
        pending_df = pending_df.join(
            dispatched_df.select(explode("lines.seq").alias("seq")), "seq", "left_anti"
        )
    dispatch_table.append_any(
        build_batch_records(assign_periods(pending_df, period_seconds), period_seconds)
    )
    return {"dispatches": dispatch_table.read()}


def read_batches(spark: SparkSession, batches: str) -> DataFrame:
    """Read a truck batch log, or read a dispatch table and convert it to the batch log schema."""
    if "lines" in Table(spark, batches, schemas.DISPATCHES).stored_columns():
        return to_batch_log(read_table(spark, batches, schemas.DISPATCHES))
    return read_table(spark, batches, schemas.BATCHES)


def publish_batches(
    spark: SparkSession,
    dispatches: str,
    output: str,
    schema_id: int = wire.BATCHES.schema_id,
) -> dict[str, DataFrame]:
    """Append each dispatched batch to ``batch_frames`` exactly once, as a frame with the 8-byte shop id as ``key``.

    New batches get the next sequence numbers in dispatch order. Batches that cannot be encoded with the topic's
    schema are written to ``unencodable_batches``.
    """
    log_table = Table(
        spark,
        f"{output}/batch_frames",
        f"{schemas.FRAMES}, key binary, batch_id string",
    )
    batches_df = to_batch_log(read_table(spark, dispatches, schemas.DISPATCHES))
    if log_table.note("schema_id") not in (None, schema_id):
        raise ValueError(
            f"{log_table.folder.path} is published under the schema id {log_table.note('schema_id')}"
        )
    tables = append_to_logs(
        output,
        ["id"],
        unencodable_batches=wire.unencodable_records(batches_df, wire.BATCHES),
    )

    new_df = batches_df.join(tables["unencodable_batches"], "id", "left_anti")
    last_seq = 0
    if log_table.revisions():
        new_df = new_df.join(
            log_table.read().selectExpr("batch_id AS id"), "id", "left_anti"
        )
        last_seq = log_table.read().count()
    if not log_table.revisions() or not new_df.isEmpty():
        sequenced_df = with_row_number(
            new_df, "seq", ["ts", "shop_id", "id"]
        ).withColumn("seq", col("seq") + last_seq)
        frames_df = wire.encode_frames(
            sequenced_df.withColumn("batch_id", col("id")),
            wire.BATCHES,
            schema_id,
            "batch_id",
        )
        log_table.append(
            frames_df.withColumn("key", wire.encode_key()),
            notes=lambda: {"schema_id": schema_id},
        )
    return tables | {"batch_frames": log_table.read()}


def dispatch_and_publish(
    spark: SparkSession,
    orders: str,
    output: str,
    period_seconds: int = PERIOD_SECONDS,
    schema_id: int = wire.BATCHES.schema_id,
) -> dict[str, DataFrame]:
    """Batch a recorded order log and publish the batches to the batch topic."""
    tables = batch_orders(spark, orders, output, period_seconds)
    return tables | publish_batches(spark, f"{output}/dispatches", output, schema_id)


def write_picking_list(
    spark: SparkSession, batches: str, output: str
) -> dict[str, DataFrame]:
    """Write ``picking_list``, the depot's load quantities per day and product, from a batch log or dispatch table."""
    return write_tables(output, picking_list=picking_list(read_batches(spark, batches)))


def write_manifests(
    spark: SparkSession, batches: str, output: str
) -> dict[str, DataFrame]:
    """Serialize each truck batch in a batch log or dispatch table as a JSON line.

    Writes the ``manifests`` table and the ``manifest_text`` directory. Reading the text files in filename order
    yields the batches sorted by id.
    """
    tables = write_tables(output, manifests=manifests(read_batches(spark, batches)))
    text_df = tables["manifests"].orderBy("sort_position").select("manifest")
    publish_next_revision(
        Folder(spark, output) / "manifest_text",
        lambda folder: text_df.write.text(folder.path),
    )
    return tables
