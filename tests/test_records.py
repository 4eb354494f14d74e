"""Tests for merging rows into records and maintaining the master table."""

import logging
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    to_multiset,
    index_by_key,
    delivery,
    get_executed_plan,
    record,
    make_df,
    write_tables,
)
from vitrine.plans import records
from vitrine.plans.ingest import copy_with_nulls_filled, ingest
from vitrine.plans.quality import quarantine_rows
from vitrine.plans.spills import find_spills, find_misparsed_records, repair_spills
from vitrine.queries.ingest import blank_fill_csv_copy
from vitrine.queries.records import fill_keys_per_sheet, linked_record_groups
from vitrine.schema import CATALOGUE_COLUMNS, KEY, VALUE_COLUMNS
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.catalogue import read_catalogue
from vitrine.sources.tables import read_table


def test_merge_distinguishes_null_empty_and_na_values(spark):
    delivery_df = delivery(
        spark,
        [
            record(None, title_text="before any key"),
            record(
                "2016-1", title_text="x ??", shape="NA", creator_1="NA", image=" b "
            ),
            record(None, title_text="x", shape=" NA", creator_1="Lee", image="a"),
            record(None, title_text="y", image="b"),
            record("NA", title_text="sentinel key"),
        ],
        [record(None, title_text="next sheet"), record("2016-1", image="(?)\r\n")],
    )
    merged_df = records.merge_sheets(delivery_df)
    columns = [
        KEY,
        "title_text",
        "shape",
        "creator_1",
        "image",
        "preference",
        "source_rows",
    ]
    assert to_multiset(merged_df.select(columns)) == to_multiset(
        [
            ("2016-1", "x x  y", None, "Lee NA", "(?)\r\n a b", "", 4),
            (None, "sentinel key", "", "", "", "", 1),
        ]
    )


def test_key_forward_fill_prunes_unused_columns(spark, small_dir):
    schemas = re.findall(
        r"ReadSchema: (\S+)", get_executed_plan(fill_keys_per_sheet(spark, small_dir))
    )
    assert set(schemas) == {f"struct<row_id:bigint,sheet_id:bigint,{KEY}:string>"}


def test_ingest_logs_input_and_writes_keys_descending(spark, tmp_path, folder, caplog):
    source = tmp_path / "export.csv"
    source.write_text("key,image\n,lost\n2001-1,a\n,b\nNA,c\n2001-10,d\n")
    with caplog.at_level(logging.INFO, "vitrine"):
        ingest(read_catalogue(spark, str(source)), folder)

    assert (
        "Read 5 raw rows" in caplog.text and "sgcool_label_text: string" in caplog.text
    )
    written = pq.read_table(sorted(Path(folder).glob("part-*")))
    assert written[KEY].to_pylist() == ["2001-10", "2001-1", None]
    assert written["image"].to_pylist() == ["d", "a b", "c"]


def test_null_filled_copy_omits_header_and_fills_only_string_columns(spark, folder):
    files_df = make_df(spark, "survey_files", [(1, "room,pieces\nhall,\n,2\n")])
    report_df = copy_with_nulls_filled(files_df, folder)

    lines = [
        line
        for part in Path(folder).glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert sorted(lines) == ['"",2', "hall,"]
    assert to_multiset(report_df) == to_multiset(
        [(1, "room", "string", 2, 1, 0), (2, "pieces", "int", 2, 0, 1)]
    )


def test_header_only_files_yield_string_columns_and_no_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, survey_files=[(1, "room,pieces\n")])
    assert to_multiset(blank_fill_csv_copy(spark, data_dir)) == to_multiset(
        [(1, "room", "string", 0, 0, 0), (2, "pieces", "string", 0, 0, 0)]
    )


def test_union_of_accepted_and_quarantined_rows_equals_input(
    spark, awkward_dir, folder
):
    input_df = read_table(spark, awkward_dir, "catalogue_rows")
    quarantine_rows(input_df, folder)

    columns = ["row_id", *VALUE_COLUMNS]
    assert to_multiset(spark.read.parquet(folder).select(columns)) == to_multiset(
        input_df.select(columns)
    )
    accepted_df = spark.read.parquet(f"{folder}/outcome=accepted")
    assert 0 < accepted_df.count() == records.filter_valid_records(accepted_df).count()


def test_apply_delivery_is_idempotent(spark, folder):
    master_table = VersionedTable(spark, folder, KEY)
    current_df = make_df(
        spark, "catalogue_records", [record("2001-1", shape="oval"), record("TBC")]
    )
    delivery_df = delivery(
        spark, [record("2001-1", shape="NA"), record("2001-2"), record("x")]
    )

    first_df = records.apply_delivery(delivery_df, current_df, master_table)
    assert to_multiset(first_df.select(KEY, "shape", "action")) == to_multiset(
        [
            ("2001-1", None, "replaced"),
            ("2001-2", "", "inserted"),
            ("TBC", None, "kept"),
        ]
    )
    second_df = records.apply_delivery(delivery_df, master_table.read(), master_table)
    assert to_multiset(second_df.drop("action")) == to_multiset(first_df.drop("action"))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_linked_groups_match_reference_connected_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups = []
    for row in records.filter_valid_records(
        read_table(spark, data_dir, "catalogue_records")
    ).collect():
        numbers, keys = set(re.findall("[0-9]{4}-[0-9]+", f"{row[KEY]}|{row.image}")), [
            row[KEY]
        ]
        for group in [group for group in groups if group[0] & numbers]:
            groups.remove(group)
            numbers, keys = numbers | group[0], keys + group[1]
        groups.append((numbers, keys))

    assert max(len(keys) for _, keys in groups) > 3
    assert to_multiset(linked_record_groups(spark, data_dir)) == to_multiset(
        (key, min(keys), len(keys)) for _, keys in groups for key in keys
    )


def test_misparsed_records_are_classified_as_altered_lost_or_invented(spark):
    # Synthetic files covering the three failure modes of parsing with a backslash escape.
    bodies = [
        'h\n2001-1,"Says ""A, B""",pots\n2001-2,sound,jugs\n',
        'h\n2002-1,"see ""A""\n2002-7 too",pots\n',
        'h\n2003-1,"C:\\",pots\n2003-2,swallowed,jugs\n',
        'h\r\n2004-1,"two\r\nlines",pots\r\n2004-2,"two\nlines",jugs\r\n',
    ]
    files_df = make_df(
        spark, "catalogue_files", [(n, "", None, body) for n, body in enumerate(bodies)]
    )
    assert to_multiset(find_misparsed_records(files_df)) == to_multiset(
        [
            ("2001-1", "altered", ["image", "object_work_type", "title_text"]),
            ("2002-1", "altered", ["image", "object_work_type"]),
            ('2002-7 too"', "invented", None),
            ("2003-1", "altered", ["image", "object_work_type"]),
            ("2003-2", "lost", None),
            ("2004-1", "altered", ["image"]),
        ]
    )


class TestSpillRepair:
    COLUMNS = [
        "physical_appearance",
        *(f"subject_terms_{number}" for number in range(1, 5)),
    ]

    # Synthetic records parsed with the wrong quote escape, each paired with its expected repair.
    CASES = {
        "one column": (
            ['"Says ""A', 'B"" by hand."', "Kin", "Salt", None],
            ['Says "A, B" by hand.', "Kin", "Salt", None, None, "repaired"],
        ),
        "two columns": (
            ['"Says ""A', 'B"" by hand', 'now faint."', "Kin", None],
            ['Says "A, B" by hand, now faint.', "Kin", None, None, None, "repaired"],
        ),
        "merged with values of other rows": (
            ['"Says ""A', 'Ferry travel B"" by hand." Tolls', "Kin", "", "Salt"],
            [
                'Says "A, B" by hand.',
                "Ferry travel Kin Tolls",
                "",
                "Salt",
                None,
                "repaired",
            ],
        ),
        "very long": (
            ['"Says ""A', "B " * 40_000 + 'C"" by hand."', "Kin", None, None],
            [
                'Says "A, ' + "B " * 40_000 + 'C" by hand.',
                "Kin",
                None,
                None,
                None,
                "repaired",
            ],
        ),
        "inch mark closes nothing": (
            ['"Says ""A', 'B"" by hand', '7" wide', None, None],
            ['Says "A, B" by hand', '7" wide', None, None, None, "truncated"],
        ),
        "no end in sight": (
            ['"Says', "Kin", "", "", ""],
            ['"Says', "Kin", "", "", "", "unclosed"],
        ),
        "two spills, the first cut short": (
            ['"Says ""A', 'B""', '"Also ""C', 'D"" here"', "Kin"],
            ['Says "A, B"', 'Also "C, D" here', "Kin", None, None, "truncated"],
        ),
        "balanced": (
            ['"A" and "B"', "", "", "", ""],
            ['"A" and "B"', "", "", "", "", "sound"],
        ),
        "plain": (
            ["", "Ferry travel", "", "", ""],
            ["", "Ferry travel", "", "", "", "sound"],
        ),
    }

    def test_rejoins_descriptions_and_realigns_columns(self, spark):
        corrupted_records = [
            record(
                case,
                **dict(zip(self.COLUMNS, cells)),
                title_text="T",
                sgcool_label_text="L",
            )
            for case, (cells, _) in self.CASES.items()
        ]
        repaired_df = repair_spills(
            make_df(spark, "catalogue_records", corrupted_records)
        )

        assert repaired_df.columns == [*CATALOGUE_COLUMNS, "repair"]
        actual_df = repaired_df.select(
            KEY, *self.COLUMNS, "repair", "title_text", "sgcool_label_text"
        )
        expected = ((case, *cells, "T", "L") for case, (_, cells) in self.CASES.items())
        assert to_multiset(actual_df) == to_multiset(expected)

    def test_restores_original_records_after_simulated_spill(self, spark):
        def simulate_spill(cells):
            quoted = (
                '"' + c.replace('"', '""') + '"' if '"' in c else c for c in cells
            )
            return [fragment for cell in quoted for fragment in cell.split(", ")]

        rng = random.Random(5)
        values = ["Kin", "Salt", "", 'Says "A, B".', 'Marked "C, D", worn, and faint.']
        originals = {str(number): rng.choices(values, k=6) for number in range(40)}

        def build_records(transform):
            return [
                (key, *(transform(cells) + [""] * 49)[:49])
                for key, cells in originals.items()
            ]

        repaired_df = repair_spills(
            make_df(spark, "catalogue_records", build_records(simulate_spill))
        )
        assert to_multiset(repaired_df.drop("repair")) == to_multiset(
            build_records(list)
        )

    def test_repairs_all_spills_and_leaves_other_records_unchanged(
        self, spark, data_root
    ):
        original_df = read_table(spark, str(data_root / "sf0.1"), "catalogue_records")
        repaired_df = repair_spills(original_df)
        before = index_by_key(original_df)
        after = index_by_key(repaired_df)

        changed_keys = {key for key in before if before[key] != after[key][:-1]}
        assert changed_keys and changed_keys == {
            key for key in after if after[key].repair != "sound"
        }
        assert find_spills(repaired_df).isEmpty()
