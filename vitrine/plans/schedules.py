"""Cleaning schedules: compute each object's next due dates from its class."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.intervals import (
    NEXT_CONSERVATION,
    NEXT_REGULAR,
    interval_days,
    next_cleaning_dates,
)
from vitrine.functions.keys import stable_uuid
from vitrine.operators.partitioning import broadcast_or_salted_join
from vitrine.operators.substring import substring_join
from vitrine.plans.labelling import objects, count_type_texts, with_best_label
from vitrine.schema import (
    CLASS,
    CONSERVATION_INTERVAL,
    ENTRY_ID,
    KEY,
    REGULAR_INTERVAL,
    TERM,
    TYPE_TEXT,
)
from vitrine.sinks.exports import export_csv

_INTERVALS = {"regular": REGULAR_INTERVAL, "conservation": CONSERVATION_INTERVAL}


def schedule_by_class(
    classified: DataFrame, class_column: str, dictionary: DataFrame, today: date
) -> DataFrame:
    """Return both due dates per object and entry whose class is a substring of the object's class.

    For example, 'Precious Metal' also matches the schedules of 'Metal', and every entry of a matched
    class produces a row. Use ``schedule_per_object`` for one row per object.
    """
    due_dates = dictionary.select(ENTRY_ID, CLASS, *next_cleaning_dates(F.lit(today)))
    matched = substring_join(
        classified, class_column, dictionary.select(CLASS).distinct(), CLASS
    )
    return broadcast_or_salted_join(matched, due_dates, [CLASS]).select(
        *classified.columns, *due_dates.columns
    )


def schedule_by_dictionary(
    records: DataFrame, dictionary: DataFrame, today: date
) -> DataFrame:
    """Run ``schedule_by_class`` without a model, using the class of each object's best-matching entry."""
    classified = with_best_label(objects(records), dictionary).select(
        KEY, TYPE_TEXT, F.col(CLASS).alias("best_class")
    )
    return schedule_by_class(classified, "best_class", dictionary, today)


def export_schedule(
    schedule: DataFrame, folder: str, num_files: int | None = None
) -> DataFrame:
    """Write a result of ``schedule_by_class`` as CSV, with an id for each row."""
    row_id = stable_uuid("schedule", F.col(KEY), F.col(ENTRY_ID)).alias("id")
    table = schedule.select(
        row_id, KEY, TYPE_TEXT, CLASS, NEXT_REGULAR, NEXT_CONSERVATION
    )
    return export_csv(table, folder, files=num_files)


def get_modal_intervals(dictionary: DataFrame) -> DataFrame:
    """Return the mode of each interval per class. Ties go to the shortest, to favour earlier cleaning."""
    return dictionary.groupBy(CLASS).agg(
        *(
            F.mode(interval_days(F.col(c)), deterministic=True).alias(c)
            for c in _INTERVALS.values()
        )
    )


def _with_modal_schedule(
    rows: DataFrame, dictionary: DataFrame, today: date, output_column: str
) -> DataFrame:
    """Add a struct of the best-matching entry's class and the due dates from its modal intervals."""
    entries = dictionary.select(ENTRY_ID, TERM, CLASS).join(
        get_modal_intervals(dictionary), CLASS
    )
    schedule = F.struct(CLASS, *next_cleaning_dates(F.lit(today)))
    return with_best_label(rows, entries).select(
        *rows.columns, schedule.alias(output_column)
    )


def schedule_per_object(
    records: DataFrame, dictionary: DataFrame, today: date
) -> DataFrame:
    """Return one class and one pair of due dates per object, using that class's modal intervals."""
    return _with_modal_schedule(objects(records), dictionary, today, "due").select(
        KEY, "due.*"
    )


def diff_schedules(
    records: DataFrame,
    current_dictionary: DataFrame,
    revised_dictionary: DataFrame,
    today: date,
) -> DataFrame:
    """Return old and new ``schedule_per_object`` values for objects affected by a dictionary revision."""
    baseline = _with_modal_schedule(objects(records), current_dictionary, today, "old")
    changed = _with_modal_schedule(baseline, revised_dictionary, today, "new").filter(
        F.col("old") != F.col("new")
    )
    output_fields = {
        "class": CLASS,
        "regular_on": NEXT_REGULAR,
        "conservation_on": NEXT_CONSERVATION,
    }
    diff_columns = [
        F.col(version)[field].alias(f"{version}_{name}")
        for name, field in output_fields.items()
        for version in ("old", "new")
    ]
    return changed.select(KEY, *diff_columns)


def build_workload_calendar(
    records: DataFrame, dictionary: DataFrame, today: date, horizon_days: int = 365
) -> DataFrame:
    """Count the objects due per day, class and kind of cleaning, with recurrences up to the horizon.

    Objects are pre-aggregated by interval, so only the counts are exploded into calendar days.
    """
    intervals = [
        interval_days(F.col(column)).alias(kind) for kind, column in _INTERVALS.items()
    ]
    days = F.col("days")
    interval_counts = (
        with_best_label(count_type_texts(records), dictionary)
        .unpivot([CLASS, "objects"], intervals, "kind", "days")
        .filter(days.between(1, horizon_days))
        .groupBy(CLASS, "kind", "days")
        .agg(F.sum("objects").alias("objects"))
    )
    return (
        interval_counts.withColumn(
            "day", F.explode(F.sequence(days, F.lit(horizon_days), days))
        )
        .groupBy(F.date_add(F.lit(today), "day").alias("due_on"), CLASS, "kind")
        .agg(F.sum("objects").alias("objects"))
    )
