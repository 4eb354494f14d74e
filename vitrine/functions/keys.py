"""Accession numbers and the identifiers derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALID_KEY_PATTERN = r"^[0-9]{4}-"
_ACCESSION_NUMBER_PATTERN = r"[0-9]{4}-[0-9]+"
_OUTER_WHITESPACE_PATTERN = r"\A[\x00-\x20]+|(?<![\x00-\x20])[\x00-\x20]++\z"
_UNSAFE_FILE_NAME_PATTERN = r"[\n\r,]"
_COLLISION_PRONE_KEY_PATTERN = rf"{_UNSAFE_FILE_NAME_PATTERN}|__|[\x00-\x20]\z"

DOCUMENT_SUFFIX = ".json"


def is_valid_key(key: Column) -> Column:
    """Check whether a key starts with a four-digit year and a hyphen. Any suffix is allowed."""
    return key.rlike(_VALID_KEY_PATTERN)


def accession_year(key: Column) -> Column:
    """Extract the year prefix from a valid key."""
    return F.substring(key, 1, 4).try_cast("int")


def accession_numbers(text: Column) -> Column:
    """Extract all accession numbers from the text, without their piece suffixes."""
    return F.regexp_extract_all(text, F.lit(_ACCESSION_NUMBER_PATTERN), 0)


def strip_key(key: Column) -> Column:
    """Strip leading and trailing spaces and control characters from a key."""
    return F.regexp_replace(key, _OUTER_WHITESPACE_PATTERN, "")


def document_id(key: Column) -> Column:
    """Derive the document id. Keys that differ only in surrounding whitespace get the same id."""
    return F.regexp_replace(strip_key(key), _UNSAFE_FILE_NAME_PATTERN, "__")


def document_file_name(key: Column) -> Column:
    """Return the document file name for a record key."""
    return F.concat(document_id(key), F.lit(DOCUMENT_SUFFIX))


def may_have_file_name_collision(key: Column) -> Column:
    """Check whether a valid key could share its file name with a valid key that sorts before it.

    Most keys cannot: they collide only with the same key plus trailing whitespace, which sorts later.
    """
    return key.rlike(_COLLISION_PRONE_KEY_PATTERN)


def stable_uuid(namespace: str, *parts: Column) -> Column:
    """Build a deterministic version 8 UUID from the SHA-256 of ``namespace`` and ``parts``.

    Unlike a random UUID, it is stable across task retries and reruns, so downstream consumers can
    deduplicate rows.
    """
    name = F.to_json(
        F.array(F.lit(namespace), *(part.cast("string") for part in parts))
    )
    return F.regexp_replace(
        F.sha2(name, 256), r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
