"""Build each record's version history (SCD Type 2) from timestamped catalogue exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.cells import CELLS, merge_cell_values, unpack_cells
from vitrine.functions.json import constant
from vitrine.operators.keyed import get_top_row_per_key
from vitrine.operators.running import with_running_aggregates
from vitrine.operators.value_sets import VALUE_SETS
from vitrine.plans.ingest import collect_file_values
from vitrine.plans.records import filter_valid_records
from vitrine.schema import KEY, VALUE_COLUMNS
from vitrine.sinks.exports import export_parquet
from vitrine.sources.catalogue import keyed_rows
from vitrine.storage import materialize


def write_history(files: DataFrame, output_dir: str) -> DataFrame:
    """Write a row per ``version`` of each valid record, and return a DataFrame over the output.

    Each file is merged separately; for equal export timestamps, the highest ``file_id`` is used.
    A version starts whenever a record differs from its previous snapshot, lists the differences
    in ``changed_columns``, and is valid until the next version starts. A record's absence from a
    later file does not close its version.

    A key may appear in every export, so ordering uses running aggregates rather than a window.
    """
    snapshots = materialize(_build_record_snapshots(files))
    lag_input = snapshots.withColumn("before", F.struct("moment", CELLS))
    lagged = with_running_aggregates(
        lag_input, {"before": F.max}, "moment", [KEY], inclusive=False
    )

    old, new = F.col(f"before.{CELLS}"), F.col(CELLS)
    changed_columns = F.filter(
        constant(VALUE_COLUMNS, "array<string>"),
        lambda _, index: old.isNotNull() & ~F.equal_null(old[index], new[index]),
    )
    changes = lagged.filter(~F.equal_null(old, new)).withColumn(
        "changed_columns", changed_columns
    )
    versions = materialize(changes.drop("before"))

    dates = versions.select(KEY, "moment", F.col("valid_from").alias("valid_to"))
    increments = dates.withColumn("version", F.lit(1))
    numbered = with_running_aggregates(increments, {"version": F.sum}, "moment", [KEY])
    lead_input = materialize(numbered).withColumn("countdown", -F.col("moment"))
    end_dates = with_running_aggregates(
        lead_input, {"valid_to": F.min}, "countdown", [KEY], inclusive=False
    )
    history = versions.join(end_dates, [KEY, "moment"]).select(
        KEY,
        CELLS,
        F.col("version").cast("int"),
        "file_id",
        "valid_from",
        "valid_to",
        "changed_columns",
    )
    return export_parquet(unpack_cells(history), output_dir)


def _build_record_snapshots(files: DataFrame) -> DataFrame:
    """Return one record per valid key and export time, with ``moment`` in epoch microseconds."""
    rows = filter_valid_records(keyed_rows(files))
    collected = collect_file_values(rows, [KEY, "file_id", "exported_at"])
    since_epoch = F.col("exported_at") - F.lit("1970-01-01").cast("timestamp_ntz")
    return get_top_row_per_key(
        collected, [KEY, "exported_at"], F.col("file_id")
    ).select(
        KEY,
        merge_cell_values(F.col(VALUE_SETS)).alias(CELLS),
        "file_id",
        F.col("exported_at").alias("valid_from"),
        (since_epoch.cast("decimal(20, 6)") * 10**6).cast("long").alias("moment"),
    )
