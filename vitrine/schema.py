"""Column names and types for the catalogue schema."""

from pyspark.sql.types import StringType, StructField, StructType

KEY = "accession_no_csv"
TYPE_TEXT = "object_work_type"
TITLE = "title_text"

# Catalogue export columns, in CSV field order.
CATALOGUE_COLUMNS = (
    "accession_no_csv",
    "image",
    "object_work_type",
    "title_text",
    "preference",
    "title_language",
    "creator_2",
    "creator_1",
    "creator_role",
    "creation_date",
    "creation_place_original_location",
    "styles_periods_indexing_terms",
    "inscriptions",
    "inscription_language",
    "scale_type",
    "shape",
    "materials_name",
    "techniques_name",
    "object_colour",
    "edition_description",
    "physical_appearance",
    *(f"subject_terms_{number}" for number in range(1, 5)),
    *(f"context_{number}" for number in range(1, 25)),
    "sgcool_label_text",
)
VALUE_COLUMNS = CATALOGUE_COLUMNS[1:]

CATALOGUE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in CATALOGUE_COLUMNS]
)
CATALOGUE_DDL = ", ".join(f"{name} string" for name in CATALOGUE_COLUMNS)

# Type dictionary columns: each entry maps a term to a class and two cleaning intervals in days.
ENTRY_ID = "entry_id"
TERM = "object_type"
CLASS = "artefact_type"
REGULAR_INTERVAL = "regular_cleaning"
CONSERVATION_INTERVAL = "conservation_cleaning"


def get_published_name(column: str) -> str:
    """Return the name used for a catalogue column in CSV headers and documents."""
    return "Image" if column == "image" else column
