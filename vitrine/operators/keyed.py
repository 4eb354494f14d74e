"""Key-based deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_top_row_per_key(
    df: DataFrame, key_cols: Sequence[str], rank: Column
) -> DataFrame:
    """Return the row with the highest ``rank`` for each key.

    Partial aggregation means each task shuffles only one row per key, however many it reads.
    """
    value_cols_sql = ", ".join(
        f"`{name}`" for name in df.columns if name not in key_cols
    )
    top_row = F.max_by(F.expr(f"struct({value_cols_sql})"), rank)
    return df.groupBy(*key_cols).agg(top_row.alias("_row")).select(*key_cols, "_row.*")


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    key_col: str,
    insert_action: str = "inserted",
    changed_keys: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df`` on ``key_col``.

    Both inputs must have the same columns and unique keys. Whole rows are replaced, nulls included.
    A new ``action`` column records each row's outcome: ``insert_action``, 'replaced' or 'kept'.

    Each side is joined only to the other's keys, so for a small update Spark broadcasts the keys
    and unchanged rows avoid a shuffle. Pass ``changed_keys`` if there is a cheaper source for those
    keys than ``updates_df``.
    """
    if changed_keys is None:
        changed_keys = updates_df.select(key_col)
    existing_keys_df = target_df.select(key_col, F.lit("replaced").alias("action"))
    upserted_df = updates_df.join(existing_keys_df, key_col, "left").fillna(
        insert_action, ["action"]
    )
    unchanged_df = target_df.select(updates_df.columns).join(
        changed_keys, key_col, "left_anti"
    )
    return upserted_df.unionByName(unchanged_df.withColumn("action", F.lit("kept")))
