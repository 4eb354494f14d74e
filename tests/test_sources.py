"""Tests for the source readers, using Python's and Spark's CSV parsers as references."""

import csv
import io
import random
from datetime import date

import pytest

from tests import awkward
from tests.helpers import to_multiset, make_df
from vitrine.schema import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA, KEY
from vitrine.sources.catalogue import parse_with_backslash_escape, read_catalogue
from vitrine.sources.csv_files import (
    cells_to_columns,
    read_large_files,
    read_small_files,
    split_files_into_rows,
)
from vitrine.sources.dictionary import read_dictionary
from vitrine.sources.documents import read_document_files
from vitrine.sources.tables import read_table
from vitrine.sources.untyped_csv import parse_untyped_files


def parse_reference_rows(body, width):
    rows = (
        row
        for row in csv.reader(io.StringIO(body.removeprefix("\ufeff"), newline=""))
        if row
    )
    return [
        (row_no, *(cell or None for cell in (row + [""] * width)[:width]))
        for row_no, row in enumerate(rows)
    ]


@pytest.mark.parametrize("max_whole_file_bytes", [10**6, 200])
def test_whole_and_split_csv_reads_match_reference_parser(
    spark, tmp_path, configure, max_whole_file_bytes
):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    configure("spark.sql.files.openCostInBytes", "1")
    rng = random.Random(2)
    fragments = ['"', '"', "\n", "\n", "\r\n", "\n\n\n", ",", "a", "\xe9"]

    def generate_body(num_rows, line_ending):
        def generate_cell():
            return "".join(rng.choices(fragments, k=rng.choice((0, 1, 3, 14))))

        lines = (
            awkward.random_csv_row(
                rng, [generate_cell(), generate_cell(), generate_cell()]
            )
            for _ in range(num_rows)
        )
        return "".join(line + line_ending * rng.choice((1, 1, 5)) for line in lines)

    # Synthetic files; the second is truncated inside a quoted cell.
    bodies = [
        generate_body(150, "\n"),
        "\ufeff" + generate_body(90, "\r\n") + 'x,"cut\noff',
        generate_body(2, "\n"),
        "",
    ]
    for file_no, text in enumerate(bodies):
        (tmp_path / f"{file_no}.csv").write_bytes(text.encode())

    rows_df = split_files_into_rows(
        read_small_files(spark, str(tmp_path), max_whole_file_bytes)
    )
    large_file_rows_df = read_large_files(
        spark, str(tmp_path), max_whole_file_bytes, lines_per_chunk=3
    )
    rows_df = (
        rows_df
        if large_file_rows_df is None
        else rows_df.unionByName(large_file_rows_df)
    )
    actual = cells_to_columns(rows_df, ["a", "b", "c"]).collect()
    assert to_multiset((row.file_id[-5:], *row[1:]) for row in actual) == to_multiset(
        (f"{file_no}.csv", *row)
        for file_no, text in enumerate(bodies)
        for row in parse_reference_rows(text, 3)
    )


@pytest.mark.parametrize("max_whole_file_bytes", [10**6, 20])
def test_keys_are_forward_filled_in_whole_and_split_files(
    spark, tmp_path, max_whole_file_bytes
):
    # Synthetic files with every representation of an empty first cell, plus non-empty lookalikes.
    rng = random.Random(3)
    bodies = [
        'h\n,lost\nk\r\n"",a\n""\n\n,b\n",",c\n"""",d\n"\n,",e\n ,f\n,"\n,"\n"',
        ",h\n,x\nk\n,y",
        '\ufeff"a header of\ntwo lines"\nk,x',
        *(awkward.random_csv_body(rng) for _ in range(20)),
    ]
    expected = []
    for file_no, body in enumerate(bodies):
        (tmp_path / f"{file_no}.csv").write_bytes(body.encode())
        filled_key = None
        for _, raw_key, cell in parse_reference_rows(body, 2)[1:]:
            filled_key = raw_key or filled_key
            expected.append((filled_key, raw_key, cell))

    rows_df = read_catalogue(spark, str(tmp_path), max_whole_file_bytes)
    assert to_multiset(
        cells_to_columns(rows_df.select(KEY, "row"), ["own_key", "cell"])
    ) == to_multiset(expected)


def test_backslash_escape_shifts_cells_after_doubled_quote(spark):
    body = 'h\n1,"Lettered ""A, B"" by hand.",next\n2,"a \\"b\\", c",next'
    parsed_df = parse_with_backslash_escape(
        make_df(spark, "catalogue_files", [(1, "", None, body)])
    )
    assert to_multiset(parsed_df.select(*CATALOGUE_COLUMNS[:4])) == to_multiset(
        [
            ("1", '"Lettered ""A', ' B"" by hand."', "next"),
            ("2", 'a "b", c', "next", None),
        ]
    )


def test_backslash_escape_matches_default_spark_csv_reader(spark, medium_dir, tmp_path):
    files_df = read_table(spark, medium_dir, "catalogue_files")
    for row in files_df.collect():
        (tmp_path / f"{row.file_id}.csv").write_bytes(row.body.encode())
    expected_df = spark.read.csv(
        str(tmp_path), CATALOGUE_SCHEMA, header=True, multiLine=True
    )

    assert expected_df.filter("""physical_appearance LIKE '"%'""").count() > 0
    assert to_multiset(
        parse_with_backslash_escape(files_df).drop("file_id", "row_no")
    ) == to_multiset(expected_df)


def test_backslash_escape_detects_line_ending_per_file(spark, tmp_path):
    # Synthetic files with mixed line endings.
    bodies = [
        'h\r\n1,"a ""A, B"" x.\nmore",n\r\n2,"a"\nb,c\r\n3,"a""b\nc",d\r\n',
        'h\r\n1,a\nb,c\r\n2,"q\r\nr\ns\rt",y\r\n3,a\rb\r\n\n4\r\n\r\n5\r\r\n6,a\nb',
        'h\n1,a\r\n2,"q\r\nr",y\n4,"x"\r\n\r\n5,"a""b\r\nc"\n',
        'h\r1,a\nb\r2,"q\rr"\r\n3\r',
    ]
    for file_no, body in enumerate(bodies):
        (tmp_path / f"{file_no}.csv").write_bytes(body.encode())
    expected_df = spark.read.csv(
        str(tmp_path), CATALOGUE_SCHEMA, header=True, multiLine=True
    )
    rows_df = read_catalogue(spark, str(tmp_path), escape="\\")
    assert to_multiset(
        cells_to_columns(rows_df.select("row"), CATALOGUE_COLUMNS)
    ) == to_multiset(expected_df)


def test_backslash_escape_handles_rows_of_any_width(spark):
    files_df = make_df(
        spark, "catalogue_files", [(1, "", None, "h\n" + "x," * 30_000 + "\ny")]
    )
    parsed_df = parse_with_backslash_escape(files_df).select(KEY, CATALOGUE_COLUMNS[-1])
    assert to_multiset(parsed_df) == to_multiset([("x", "x"), ("y", None)])


def test_read_dictionary_keeps_entries_with_malformed_integers(spark, tmp_path):
    path = tmp_path / "types.csv"
    path.write_bytes(
        b'a,b,c,d\r\n"pots, lidded",Clay,30,365\r\n\r\njugs,Clay,soon,yearly\r\n'
    )
    assert to_multiset(read_dictionary(spark, str(path))) == to_multiset(
        [
            (2, "pots, lidded", "Clay", "30", 365, False),
            (4, "jugs", "Clay", "soon", None, True),
        ]
    )


def test_schema_inference_picks_narrowest_compatible_type(spark):
    bodies = [
        (5, "x\n3000000000,x,,,2\n"),
        (2, "a,b,c,d,e,f\n1,2,TRUE,2024-02-29,0.5\n"),
    ]
    parsed_df = parse_untyped_files(make_df(spark, "survey_files", bodies))

    assert parsed_df.columns == list("abcdef")
    assert [
        dtype for _, dtype in parsed_df.dtypes
    ] == "bigint string boolean date double string".split()
    assert to_multiset(parsed_df) == to_multiset(
        [
            (1, "2", True, date(2024, 2, 29), 0.5, None),
            (3_000_000_000, "x", None, None, 2.0, None),
        ]
    )


def test_read_document_files_preserves_names_and_bodies(spark, tmp_path):
    files = {
        "2020-1 to 5.json": '{\n"id": "x"\n}',
        "2020-2 +%41\xe9.json": "{",
        "blank.json": "\n",
    }
    files["empty.json"] = ""
    for name, body in files.items():
        (tmp_path / name).write_text(body)
    documents_df = read_document_files(spark, str(tmp_path))
    assert to_multiset(documents_df.select("file_name", "body")) == to_multiset(
        files.items()
    )
