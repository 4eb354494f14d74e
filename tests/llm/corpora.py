"""Synthetic text and small corpora for tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from vitrine.sources.tables import table_path
from vitrine.storage import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for two synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ro ra mi no ta shi ya wa tsu ne ho".split(),
    "el": "el ber schen und lich gen pf au dr eis ung \xe4 \xf6 st".split(),
}

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "doc id_key text_key size score digest draw group rank place label data position count"
    " overlap stays epochs source_key number result"
).split()


def generate_text(seed, num_words, lang="ka"):
    """Generate synthetic text with ten words per line. Different seeds share no phrases."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )


def make_corpus(spark, texts):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def collect_column(rows, name):
    """Collect a column's values, ordered by ``doc_id``."""
    return [row[name] for row in sorted(rows.collect(), key=lambda row: row.doc_id)]


def apply_to_texts(spark, texts, column_fn):
    """Apply a column function to the texts and return the results in input order."""
    docs = make_corpus(spark, texts)
    return collect_column(docs.withColumn("result", column_fn(docs.text)), "result")


REPEATED = generate_text("repeated", 90)
SHARED_ID = generate_text("shared id", 80)
LONG = generate_text("long", 90_000)

# Covers nulls in every column, empty and very long texts, a duplicate row, and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, None, "ka", "a", None),
    (2, "", None, "a", 0),
    (3, " \t\r\n", "ka", None, 4),
    (4, REPEATED, "ka", "b", len(REPEATED)),
    (4, REPEATED, "ka", "b", len(REPEATED)),
    (4, SHARED_ID, None, "b", len(SHARED_ID)),
    (None, REPEATED, "ka", None, len(REPEATED)),
    (None, None, None, None, None),
    (5, LONG, "ka", "c", len(LONG)),
    (6, "\U0001f600" * 300, "el", "c", 300),
    (7, generate_text("other", 60, "el"), "el", "a", None),
]


def write_table(data_dir, name, rows, **column_types):
    schema = pa.schema(column_types.items())
    table = pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    pq.write_table(table, table_path(data_dir, name))


def read_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()
