"""Identifiers for orders and batches."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, md5, regexp_replace


def stable_id(namespace: str, *key_cols: Column | str) -> Column:
    """Return a deterministic, UUID-formatted identifier derived from ``namespace`` and ``key_cols``.

    Task retries and log replays produce the same identifier, so consumers can deduplicate on it.
    """
    digest = md5(concat_ws("/", lit(namespace), *key_cols))
    return regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
