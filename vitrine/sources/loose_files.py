"""Column expressions for source file metadata."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name() -> Column:
    """Return the URL-decoded name of the source file."""
    # Spark reports a URI-encoded name, where '+' is literal and must not be decoded as a space.
    encoded_name = F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded_name).alias("file_name")


def modified_at() -> Column:
    """Return the source file's modification time in the session time zone."""
    return (
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at")
    )
