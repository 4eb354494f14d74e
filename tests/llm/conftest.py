import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    SHARED_ID,
    write_table,
)
from vitrine.storage import create_small_dataframe


@pytest.fixture
def odd_docs(spark):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return (
        create_small_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
        .coalesce(2)
        .withColumns(extra_columns)
    )


@pytest.fixture
def no_docs(spark):
    return create_small_dataframe(spark, [], DOCUMENTS_SCHEMA)


def write_corpus(data_dir, documents, labels, benchmark):
    int64 = pa.int64()
    string = pa.string()
    int32 = pa.int32()
    column_types = dict(
        doc_id=int64, text=string, lang=string, source=string, n_chars=int64
    )
    write_table(
        data_dir,
        "documents",
        documents,
        **column_types,
        **dict.fromkeys(CONFLICTING_COLUMN_NAMES, string)
    )
    write_table(
        data_dir,
        "labels",
        labels,
        doc_id=int64,
        quality=int32,
        toxic=int32,
        text=string,
    )
    write_table(
        data_dir, "benchmark", benchmark, item_id=int64, text=string, words=string
    )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    labels = [
        (4, 1, 0),
        (4, 1, 0),
        (4, 0, None),
        (5, 1, 0),
        (6, 0, 1),
        (None, 1, 1),
        (1, None, 1),
    ]
    benchmark = [(0, None), (1, ""), (None, SHARED_ID[:200]), (None, SHARED_ID[:200])]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_ROWS, labels, benchmark
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])
