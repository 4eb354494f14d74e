"""Queries for cleaning schedules based only on dictionary lookups."""

from pyspark.sql import DataFrame, SparkSession

from vitrine.plans import schedules
from vitrine.queries import AS_OF
from vitrine.queries.ingest import DICTIONARY_ENTRIES_SQL
from vitrine.queries.shared_sql import BEST_LABELS, OBJECTS, join_best_entry_sql, days
from vitrine.sources.dictionary import read_dictionary
from vitrine.sources.tables import (
    read_records_and_dictionary,
    read_repartitioned,
    read_table,
    table_path,
)
from vitrine.storage import scratch_folder

_TODAY = f"DATE '{AS_OF.date()}'"


def export_schedule_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one schedule row for each object and each dictionary entry of its class."""
    schedule_df = schedules.schedule_by_dictionary(
        read_repartitioned(spark, data_dir, "catalogue_records"),
        read_table(spark, data_dir, "object_types"),
        AS_OF.date(),
    )
    return schedules.export_schedule(schedule_df, scratch_folder(spark, "schedule"))


SCHEDULE_WITHOUT_IDS_SQL = f"""
SELECT accession_no_csv, object_work_type, entry.artefact_type,
       {_TODAY} + {days("entry.regular_cleaning")} AS next_reg_cleaning_on,
       {_TODAY} + {days("entry.conservation_cleaning")} AS next_conservation_cleaning_on
FROM {BEST_LABELS} AS best
JOIN object_types AS entry ON contains(best.artefact_type, entry.artefact_type)
"""


def schedule_one_per_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per object with its class and both next cleaning dates."""
    return schedules.schedule_per_object(
        *read_records_and_dictionary(spark, data_dir), AS_OF.date()
    )


def _schedule_per_object_sql(dictionary_table: str) -> str:
    def interval_mode_sql(interval_column: str) -> str:
        return f"""(
            SELECT {days(interval_column)} AS usual FROM {dictionary_table}
            WHERE artefact_type = best.artefact_type AND usual IS NOT NULL
            GROUP BY usual ORDER BY count(*) DESC, usual LIMIT 1
        )"""

    return f"""
    SELECT accession_no_csv, artefact_type,
           {_TODAY} + {interval_mode_sql("regular_cleaning")} AS next_reg_cleaning_on,
           {_TODAY} + {interval_mode_sql("conservation_cleaning")} AS next_conservation_cleaning_on
    FROM {join_best_entry_sql(OBJECTS, "accession_no_csv", dictionary_table)} AS best
    """


SCHEDULE_PER_OBJECT_SQL = _schedule_per_object_sql("object_types")


def rescheduled_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects whose class or cleaning dates would change under the revised dictionary."""
    revised_df = read_dictionary(spark, table_path(data_dir, "object_type_lines"))
    return schedules.diff_schedules(
        *read_records_and_dictionary(spark, data_dir), revised_df, AS_OF.date()
    )


SCHEDULE_CHANGES_SQL = f"""
WITH revised AS (SELECT line_no AS entry_id, * FROM ({DICTIONARY_ENTRIES_SQL}))
SELECT accession_no_csv, old_class, new_class, old_regular_on, new_regular_on,
       old_conservation_on, new_conservation_on
FROM ({SCHEDULE_PER_OBJECT_SQL})
     AS earlier (accession_no_csv, old_class, old_regular_on, old_conservation_on)
JOIN ({_schedule_per_object_sql("revised")})
     AS later (accession_no_csv, new_class, new_regular_on, new_conservation_on)
USING (accession_no_csv)
WHERE old_class IS DISTINCT FROM new_class OR old_regular_on IS DISTINCT FROM new_regular_on
   OR old_conservation_on IS DISTINCT FROM new_conservation_on
"""


def cleaning_workload_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects due for recurring cleaning over the next year by day, class and cleaning type."""
    return schedules.build_workload_calendar(
        *read_records_and_dictionary(spark, data_dir), AS_OF.date()
    )


WORKLOAD_SQL = f"""
SELECT {_TODAY} + CAST(elapsed AS INT) AS due_on, artefact_type, kind, count(*) AS objects
FROM (
    SELECT artefact_type, unnest(['regular', 'conservation']) AS kind,
           unnest([{days("regular_cleaning")}, {days("conservation_cleaning")}]) AS cycle_days
    FROM {BEST_LABELS}
)
JOIN range(1, 366) AS calendar(elapsed) ON cycle_days >= 1 AND elapsed % greatest(cycle_days, 1) = 0
GROUP BY due_on, artefact_type, kind
"""
