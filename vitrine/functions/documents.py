"""Column expressions that build a search document from a catalogue record's 50 columns."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.json import constant
from vitrine.schema import CATALOGUE_COLUMNS, KEY, TITLE, get_published_name


def _build_unicode_escapes(characters: Iterable[str]) -> dict[str, str]:
    return {character: f"\\u{ord(character):04x}" for character in characters}


# Replacements for special characters in a document's flattened content. They are applied in this
# order so that no replacement introduces a character that a later one would match.
_CONTENT_ESCAPES = {
    "\\": "\\\\",
    '"': "\\",
    "\t": "\\t",
    "\b": "\\b",
    "\n": "\\n",
    "\r": "\\r",
    "\f": "\\f",
    **_build_unicode_escapes(
        chr(code) for code in range(0x20) if chr(code) not in "\t\b\n\r\f"
    ),
    **_build_unicode_escapes("<>&='\u2028\u2029"),
    ",": "\n",
    "{": "",
    "}": "",
}
_SPECIAL_CHARACTER_PATTERN = (
    f"[{''.join(_build_unicode_escapes(_CONTENT_ESCAPES).values())}]"
)


@dataclass(frozen=True)
class Provenance:
    """The origin and creation time recorded in a document."""

    path: str
    created_at: datetime
    source: str = "catalogue"


def flatten_content() -> Column:
    """Build searchable text with one indented ``name: value`` paragraph per non-null column."""
    labels = constant(
        [f"  {get_published_name(c)}: " for c in CATALOGUE_COLUMNS], "array<string>"
    )
    values = F.expr(f"array({', '.join(CATALOGUE_COLUMNS)})")

    def format_paragraph(value: Column, index: Column) -> Column:
        return F.when(
            value.isNotNull(),
            F.concat(labels[index], _escape_special_characters(value)),
        )

    paragraphs = F.array_join(F.transform(values, format_paragraph), "\n\n")
    return F.concat(F.lit("\n"), paragraphs, F.lit("\n"))


def _escape_special_characters(value: Column) -> Column:
    """Apply replacements only for the special characters present, as most values have none."""
    matches = F.regexp_extract_all(value, F.lit(_SPECIAL_CHARACTER_PATTERN), 0)
    ordered_chars = F.array_intersect(
        constant(list(_CONTENT_ESCAPES), "array<string>"), matches
    )
    escapes = constant(_CONTENT_ESCAPES, "map<string, string>")
    escaped = F.aggregate(
        ordered_chars, value, lambda acc, ch: F.replace(acc, ch, escapes[ch])
    )
    return F.when(value.rlike(_SPECIAL_CHARACTER_PATTERN), escaped).otherwise(value)


def metadata() -> Column:
    """Return the record as a struct with published field names."""
    fields = ", ".join(
        f"{name} AS {get_published_name(name)}" for name in CATALOGUE_COLUMNS
    )
    return F.expr(f"struct({fields})")


def document(provenance: Provenance) -> Column:
    """Wrap the record in the envelope that the search index expects."""
    timestamp = F.lit(provenance.created_at.strftime("%Y%m%d%H%M%S"))
    return F.struct(
        F.col(KEY).alias("id"),
        F.col(TITLE).alias("title"),
        F.lit(provenance.source).alias("source"),
        F.lit(provenance.path).alias("path"),
        flatten_content().alias("content"),
        timestamp.alias("createdDate"),
        F.lit(0).alias("version"),
        F.lit(False).alias("latest"),
        F.array().cast("array<string>").alias("roles"),
        metadata().alias("metadata"),
        timestamp.alias("nlpDate"),
        F.lit(0).alias("connectorId"),
        F.struct(F.lit(None).cast("string").alias("tagId")).alias("tags"),
    )


def build_document_json(provenance: Provenance) -> Column:
    """Serialise the document to JSON, omitting null fields but keeping empty strings."""
    return F.to_json(document(provenance), {"ignoreNullFields": "true"})
