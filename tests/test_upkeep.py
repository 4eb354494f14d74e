"""Tests for the catalogue maintenance reports, using hand-written expected results."""

from datetime import date

from tests.helpers import to_multiset, index_by_key, delivery, record, make_df
from vitrine.plans.accessions import key_repairs, find_missing_pieces
from vitrine.plans.dictionary import suggest_terms
from vitrine.plans.quality import find_cross_sheet_key_leaks
from vitrine.plans.records import preview_delivery
from vitrine.plans.schedules import diff_schedules


def make_records_with_types(spark, *type_texts):
    rows = [
        record(f"2001-{n}", object_work_type=text) for n, text in enumerate(type_texts)
    ]
    return make_df(spark, "catalogue_records", rows)


def test_key_repairs_flag_collisions_with_existing_or_suggested_keys(spark):
    expected = [
        (" 1987-000123", "leading_space", "1987-000123", True),
        ("87-000123", "short_year", "1987-000123", True),
        ("1987/000124", "slash", "1987-000124", False),
        ("No. 2001-5", "prefix", "2001-5", True),
        ("24-1", "short_year", "2024-1", False),
        ("\uff12\uff10\uff10\uff13-7", "wide_digits", "2003-7", False),
        ("unnumbered", "no_number", None, False),
        ("TBC", "no_number", None, False),
    ]
    records_df = make_df(
        spark, "catalogue_records", map(record, ["2001-5", *(r[0] for r in expected)])
    )
    assert to_multiset(key_repairs(records_df, 2024)) == to_multiset(expected)


def test_find_missing_pieces_handles_numbers_of_any_length(spark):
    keys = [
        "2001-1-001",
        "2001-1-0000002",
        "2001-1-003 ",
        "2001-2",
        "2001-3-" + "9" * 30,
    ]
    keys += ["2001-4-002", "2001-4-02", "2001-4-1000001"]
    assert to_multiset(
        find_missing_pieces(make_df(spark, "catalogue_records", map(record, keys)))
    ) == to_multiset(
        [("2001-3", 1, 2**63 - 2), ("2001-4", 1, 1), ("2001-4", 3, 1_000_000)]
    )


def test_preview_counts_filled_rewritten_and_erased_cells(spark):
    existing_record = record("2001-1", shape="oval", image="a", title_text="T")
    current_df = make_df(
        spark, "catalogue_records", [existing_record, record("2001-2", image="b")]
    )
    delivery_df = delivery(
        spark, [record("2001-1", image="c", title_text="T", creator_1="Lee")]
    )
    preview = index_by_key(preview_delivery(delivery_df, current_df), "column_name")

    assert preview.pop("creator_1")[1:] == (1, 1, 0, 0)
    assert preview.pop("image")[1:] == (1, 0, 1, 0)
    assert preview.pop("shape")[1:] == (1, 0, 0, 1)
    assert {row[1:] for row in preview.values()} == {(1, 0, 0, 0)}


def test_key_leaks_affect_only_rows_before_first_key_in_sheet(spark):
    delivery_df = delivery(
        spark, map(record, [None, "2001-1", None]), map(record, [None, "2001-2", None])
    )
    assert to_multiset(find_cross_sheet_key_leaks(delivery_df)) == to_multiset(
        [(3, 1, None, "2001-1")]
    )


def test_suggested_terms_identify_one_class_and_match_unlabelled_objects(spark):
    type_texts = ["old glazed pots", "old lidded pots", "old chairs"] * 5 + [
        "old glazed jug",
        "glazed",
    ]
    dictionary_df = make_df(
        spark, "object_types", [(1, "pots", "Clay"), (2, "chairs", "Wood")]
    )
    suggestions_df = suggest_terms(
        make_records_with_types(spark, *type_texts), dictionary_df
    )
    actual_df = suggestions_df.select(
        "token", "artefact_type", "labelled_objects", "unlabelled_objects"
    )
    assert to_multiset(actual_df) == to_multiset([("glazed", "Clay", 5, 2)])


def test_dictionary_revision_reschedules_objects_with_changed_class_or_interval(spark):
    pots = (1, "pots", "Clay", "1", 2)
    jugs = (3, "jugs", "Clay", "1", 2)
    current_df = make_df(spark, "object_types", [pots, (2, "chairs", "Wood", "3", 4)])
    revised_df = make_df(
        spark, "object_types", [pots, (2, "chairs", "Wood", "5", 4), jugs]
    )
    records_df = make_records_with_types(spark, "pots", "chairs", "jugs", "hats")
    dates = [date(2024, 7, 1 + offset) for offset in range(6)]

    assert to_multiset(
        diff_schedules(records_df, current_df, revised_df, dates[0])
    ) == to_multiset(
        [
            ("2001-1", "Wood", "Wood", dates[3], dates[5], dates[4], dates[4]),
            ("2001-2", None, "Clay", None, dates[1], None, dates[2]),
        ]
    )
