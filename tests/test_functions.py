"""Tests for scalar column functions. All malformed test data is synthetic."""

import json
import re
import sys
import uuid
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from vitrine.functions import cells, csv, intervals, keys, text
from vitrine.functions.json import parse_object, string_value
from vitrine.sources.documents import parse_time_stamp


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected):
        inputs = F.explode(F.lit(list(expected)).cast("array<string>"))
        df = spark.range(1).select(inputs.alias("input"))
        assert dict(df.select("input", column_fn(F.col("input"))).collect()) == expected

    return assert_outputs


def test_valid_key_requires_only_year_and_hyphen_prefix(check):
    valid = ["2016-00122", "2016-", "2017-1 to 5", "2016-1\r\n(no image)"]
    invalid = [
        " 2016-1",
        "x2016-1",
        "87-1",
        "\uff12\uff10\uff11\uff16-1",
        "TBC\n2016-1",
        "",
    ]
    check(keys.is_valid_key, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False))


def test_document_file_names(check):
    check(
        keys.document_file_name,
        {
            "\x00 2016-1\r\n\t": "2016-1.json",
            "2016-1\r\n\r\n(no image)": "2016-1________(no image).json",
            "2016-1, 2016-2": "2016-1__ 2016-2.json",
            "2016-1 \u2028": "2016-1 \u2028.json",
        },
    )


def test_file_name_collision_check_flags_every_superseded_key(spark):
    suffixes = (
        suffix for size in range(5) for suffix in product(" \n,_1", repeat=size)
    )
    df = spark.createDataFrame(
        [("2016-" + "".join(suffix),) for suffix in suffixes], "key string"
    )
    flagged_df = df.select(
        "key", keys.document_id(df.key), keys.may_have_file_name_collision(df.key)
    )

    min_key_by_doc_id = {}
    for key, doc_id, may_collide in sorted(flagged_df.collect()):
        assert min_key_by_doc_id.setdefault(doc_id, key) == key or may_collide
        assert not may_collide or key != "2016-1 _1"


def test_accession_numbers_drop_piece_suffixes(check):
    check(
        keys.accession_numbers,
        {
            "1987-000123-002 and 12001-7": ["1987-000123", "2001-7"],
            "2019-": [],
            None: None,
        },
    )


def test_stable_uuids_are_valid_unique_and_deterministic(spark):
    parts_df = spark.createDataFrame(
        [("a", "bc"), ("ab", "c"), ("abc", None), (None, "abc")]
    )
    ids_df = parts_df.select(keys.stable_uuid("test", F.col("_1"), F.col("_2")))
    first, second = ([row[0] for row in ids_df.collect()] for _ in range(2))

    assert first == second
    assert len(set(first)) == 4
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).version == 8
        for value in first
    )


def test_clean_cell_trims_only_spaces_before_removing_repeated_question_marks(check):
    check(
        cells.clean_cell,
        {
            " x ?? ": "x ",
            "glass (?)": "glass (?)",
            "\ta \r\n": "\ta \r\n",
            "???": "",
            None: None,
        },
    )


def test_clean_cell_fully_leaves_no_leading_or_trailing_spaces(check):
    check(cells.clean_cell_fully, {" x ?? ": "x", " ??? ": None, "a ?? b": "a  b"})


def test_words_drops_only_trailing_empty_strings(check):
    check(
        text.words,
        {" a  b\tc  ": ["", "a", "", "b\tc"], "": [""], "   ": [], None: None},
    )


def test_tokens_are_lowercase_ascii_and_exclude_stop_word(check):
    check(
        text.kept_tokens,
        {
            "NA Caf\xe9s (x_1) [nab] na x_1": ["caf", "s", "x_1", "nab", "x_1"],
            "(?)": [],
        },
    )


def test_tokens_use_unicode_lowercasing_for_all_characters(check):
    uppercase_text = " ".join(
        f"a{c}b" for c in map(chr, range(sys.maxunicode)) if c != c.lower()
    )
    check(
        text.tokens, {uppercase_text: re.findall("[a-z0-9_]+", uppercase_text.lower())}
    )


def test_contains_as_word_matches_any_occurrence_without_adjacent_ascii_letters(check):
    check(
        lambda value: text.contains_as_word(value, F.lit("a.a")),
        {"xa.a.a": True, "1a.a\xe9": True, "xa.a": False, "a.ab": False, "a-a": False},
    )


def test_interval_days_parses_only_valid_intervals(check):
    invalid = ["30 days", "", "100000", "7\n", "\t7", "1.0", "+", "\uff17", None]
    check(
        intervals.interval_days,
        {" 45 ": 45, "+60": 60, "-7": -7} | dict.fromkeys(invalid),
    )


def test_csv_cells(check):
    expected = {
        'a,"b ""c"", d",': ["a", 'b "c", d', ""],
        '7" wide, "x",a""b': ['7" wide', ' "x"', 'a""b'],
        '"""","","\\","\r\n"': ['"', "", "\\", "\r\n"],
        'a,"cut, ""off""': ["a", 'cut, "off"'],
        ',"': ["", ""],
    }
    check(csv.csv_cells, expected)
    check(csv.cell_count, {row: len(values) for row, values in expected.items()})
    check(csv.first_cell, {row: values[0] or None for row, values in expected.items()})


def test_csv_functions_handle_very_long_cells(check):
    value = 'say "a,b"\n' * 50_000
    row = '"' + value.replace('"', '""') + '",x'
    check(
        lambda body: F.transform(csv.csv_rows(body), csv.csv_cells),
        {row: [[value, "x"]]},
    )
    check(csv.ends_inside_quotes, {row: False, row[:-3]: True})


def test_parse_object_requires_single_well_formed_json_object(check):
    valid = json.dumps({"a": "x"})
    # Synthetic invalid inputs.
    invalid = [
        valid[:-1],
        valid + "x",
        valid + "]",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
    ]
    invalid += [
        "{'a': 'x'}",
        '{"a": "x",}',
        '{"a": "x", "b": NaN}',
        '"a"',
        "null",
        "",
        None,
    ]
    check(
        lambda body: parse_object(body, "a string").isNotNull(),
        {f" {valid}\n": True, "{}": True} | dict.fromkeys(invalid, False),
    )


def test_string_value_returns_null_for_non_string_json(check):
    check(
        lambda body: string_value(parse_object(body, "a variant")["a"]),
        {
            '{"a": "1\\n"}': "1\n",
            '{"a": 1}': None,
            '{"a": ["x"]}': None,
            '{"a": null}': None,
        },
    )


def test_timestamp_parsing_rejects_invalid_values_and_ignores_session_time_zone(
    check, configure
):
    configure("spark.sql.session.timeZone", "America/New_York")
    invalid = [
        "20230229000000",
        "20240101000060",
        "00000101000000",
        "2024-01-01",
        "2024",
        "",
    ]
    check(
        parse_time_stamp,
        {"20240310023000": datetime(2024, 3, 10, 2, 30)} | dict.fromkeys(invalid),
    )
