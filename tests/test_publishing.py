"""Round-trip tests for documents, exports and the search index."""

import json
import re
import uuid
from dataclasses import replace
from pathlib import Path
from urllib.parse import quote_plus

import pytest

from tests.helpers import to_multiset, index_by_key, record, make_df, write_tables
from vitrine.functions.documents import Provenance
from vitrine.plans import archive, publishing
from vitrine.queries import AS_OF
from vitrine.queries import publishing as queries
from vitrine.schema import KEY, TITLE, TYPE_TEXT, get_published_name
from vitrine.sinks.tables import VersionedTable
from vitrine.sources.tables import read_table


def document_id(key):
    return re.sub("[\n\r,]", "__", key.strip("".join(map(chr, range(33)))))


@pytest.fixture(scope="module")
def valid(spark, awkward_dir):
    records = index_by_key(read_table(spark, awkward_dir, "catalogue_records"))
    return {key: row for key, row in records.items() if re.match("[0-9]{4}-", key)}


@pytest.fixture(scope="module")
def winners(valid):
    min_key_by_doc_id = {document_id(key): key for key in sorted(valid, reverse=True)}
    assert len(min_key_by_doc_id) < len(valid)
    return min_key_by_doc_id


@pytest.fixture(scope="module")
def check_document(spark, awkward_dir, valid):
    content_by_key = dict(queries.flatten_record_content(spark, awkward_dir).collect())

    def assert_matches_record(body, key):
        document = json.loads(body)
        fields = {
            get_published_name(c): v
            for c, v in valid[key].asDict().items()
            if v is not None
        }
        assert document.pop("path")
        assert document == {
            "id": key,
            **({"title": fields[TITLE]} if TITLE in fields else {}),
            "source": "catalogue",
            "content": content_by_key[key],
            "createdDate": "20240701000000",
            "nlpDate": "20240701000000",
            "version": 0,
            "connectorId": 0,
            "latest": False,
            "roles": [],
            "tags": {},
            "metadata": fields,
        }
        return document

    return assert_matches_record


def test_exported_json_line_contains_nested_document(spark, tmp_path, folder):
    row = record("2016-1 ", image="", title_text='A "B", {c} <\\>\r\n\x1f')
    records_df = make_df(spark, "catalogue_records", [row])
    publishing.export_documents(
        records_df, Provenance(folder, AS_OF), str(tmp_path / "report")
    )

    (line,) = (
        json.loads(line) for part in Path(folder).glob("part-*") for line in part.open()
    )
    assert line["file_name"] == "2016-1.json"
    assert line["document"]["path"] == folder
    assert line["document"]["content"] == (
        "\n  accession_no_csv: 2016-1 \n\n  Image: \n\n"
        "  title_text: A \\B\\\n c \\u003c\\\\\\u003e\\r\\n\\u001f\n"
    )


def test_rerun_reports_collisions_and_removes_stale_documents(
    spark, tmp_path, folder, caplog
):
    report_path = str(tmp_path / "report")
    for keys in (["2016-9"], ["2016-1\r\n", "2016-1", "TBC"]):
        records_df = make_df(spark, "catalogue_records", list(map(record, keys)))
        written_df = publishing.export_documents(
            records_df, Provenance(folder, AS_OF), report_path
        )

    assert [json.loads(row.document)["id"] for row in written_df.collect()] == [
        "2016-1"
    ]
    assert to_multiset(spark.read.parquet(report_path)) == to_multiset(
        [("2016-1\r\n", "2016-1.json")]
    )
    assert "lose their file name" in caplog.text


def test_unpack_writes_one_file_per_document(spark, tmp_path, folder, caplog):
    safe_keys = ["2016-1 to 5", "2016-2\r\n(\xe9)", "2016-3.gz"]
    unsafe_keys = ["2016-4/5", "2016-" + "6" * 300]
    records_df = make_df(
        spark, "catalogue_records", list(map(record, safe_keys + unsafe_keys))
    )
    publishing.export_documents(
        records_df, Provenance(folder, AS_OF), str(tmp_path / "report")
    )

    output_dir = tmp_path / "single files"
    skipped_df = publishing.unpack_documents(spark, folder, str(output_dir))
    assert {
        path.name: json.loads(path.read_bytes())["id"] for path in output_dir.iterdir()
    } == {f"{document_id(key)}.json": key for key in safe_keys}
    assert to_multiset(skipped_df) == to_multiset(
        (f"{key}.json",) for key in unsafe_keys
    )
    assert "no file can have" in caplog.text

    expected = {path: path.read_text() for path in output_dir.iterdir()} | {
        output_dir / "notes.txt": "keep"
    }
    (output_dir / "notes.txt").write_text("keep")
    (output_dir / "2016-3.gz.json").write_text("outdated")
    publishing.unpack_documents(spark, folder, str(output_dir))
    assert {path: path.read_text() for path in output_dir.iterdir()} == expected


def test_refresh_marks_files_created_replaced_kept_or_unusable(spark, tmp_path):
    stored_files = {"2016-1.json": "old", "_a:b.json": "", ".json": "\ufeff\r\n"}
    stored_files |= {"x.txt": "", "\0.json": ""}
    data_dir = write_tables(
        tmp_path,
        catalogue_records=map(
            record, ["2016-1", "2016-1 ", "2016-2\r\n", "2016-3/4", "TBC"]
        ),
        stored_documents=[(name, AS_OF, body) for name, body in stored_files.items()],
    )
    refreshed = queries.refresh_document_files(spark, data_dir).collect()
    actual = (
        (*row[:3], json.loads(row.body)["id"] if all(row) else row.body)
        for row in refreshed
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("2016-1.json", "replaced", "2016-1", "2016-1"),
            ("2016-2.json", "created", "2016-2\r\n", "2016-2\r\n"),
            ("2016-3/4.json", "unusable", "2016-3/4", None),
            ("_a:b.json", "kept", None, ""),
            (".json", "kept", None, "\ufeff\r\n"),
            ("x.txt", "unusable", None, None),
            ("\0.json", "unusable", None, None),
        ]
    )


def test_restores_records_from_exported_documents(
    spark, awkward_dir, tmp_path, valid, winners
):
    exported = queries.export_json_documents(spark, awkward_dir).collect()
    stored_df = make_df(
        spark, "stored_documents", [(r.file_name, AS_OF, r.document) for r in exported]
    )
    # Synthetic truncated JSON body.
    malformed_df = make_df(
        spark, "stored_documents", [("cut.json", AS_OF, '{"metadata": {')]
    )
    output_dirs = str(tmp_path / "records"), str(tmp_path / "unusable")

    restored_df = archive.restore_records(stored_df.union(malformed_df), *output_dirs)
    assert to_multiset(restored_df) == to_multiset(
        (*valid[key], f"{doc_id}.json") for doc_id, key in winners.items()
    )
    assert to_multiset(spark.read.parquet(output_dirs[1])) == to_multiset(malformed_df)


def test_export_deduplicates_documents_by_file_name(
    spark, awkward_dir, winners, check_document
):
    exported = index_by_key(
        queries.export_json_documents(spark, awkward_dir), "file_name"
    )

    assert set(exported) == {f"{doc_id}.json" for doc_id in winners}
    for doc_id, key in winners.items():
        row = exported[f"{doc_id}.json"]
        document = check_document(row.document, key)
        assert (row.id, row.title) == (key, document.get("title"))
        assert row.metadata_fields == len(document["metadata"])


def test_large_bulk_lot_document_is_not_truncated(spark, tmp_path):
    title = "x" * 20_100_000
    data_dir = write_tables(
        tmp_path,
        catalogue_records=[record("1958-1", title_text=title)],
        catalogue_files=[(1, "lot.csv", AS_OF, f"header\n1958-1,,,{title}")],
        stored_documents=[("1958-1.json", AS_OF, json.dumps({"title": title}))],
    )
    for query in (
        queries.export_json_documents,
        queries.csv_to_json_documents,
        queries.publish_document_messages,
        queries.read_stored_documents,
    ):
        assert to_multiset(
            query(spark, data_dir).selectExpr("length(title)")
        ) == to_multiset([(len(title),)])


def test_catalogue_export_preserves_cell_values(spark, awkward_dir, valid):
    exported = index_by_key(queries.export_catalogue_csv(spark, awkward_dir), "id")
    assert to_multiset(row[1:] for row in exported.values()) == to_multiset(
        (key, row[TYPE_TEXT], row[TITLE]) for key, row in valid.items()
    )


def test_builds_put_request_for_each_valid_record(
    spark, awkward_dir, valid, check_document
):
    requests = index_by_key(queries.index_upsert_requests(spark, awkward_dir))

    assert set(requests) == set(valid)
    for key, request in requests.items():
        path = "/books/_doc/" + quote_plus(document_id(key), safe="*").replace(
            "~", "%7E"
        )
        assert request[1:5] == (document_id(key), "PUT", path, "application/json")
        check_document(request.body, key)


def test_publishes_message_for_each_valid_record(
    spark, awkward_dir, valid, check_document
):
    messages = index_by_key(queries.publish_document_messages(spark, awkward_dir), "id")

    assert set(messages) == set(valid)
    assert len(
        {uuid.UUID(message.message_key) for message in messages.values()}
    ) == len(valid)
    for key, message in messages.items():
        assert (message.topic, message.title) == (publishing.TOPIC, valid[key][TITLE])
        check_document(message.message_value, key)


def test_index_entries_are_created_replaced_or_kept(
    spark, awkward_dir, winners, check_document
):
    stored = read_table(spark, awkward_dir, "stored_documents").collect()
    before = {
        row.file_name[:-5]: row.body
        for row in stored
        if row.file_name.endswith(".json")
    }
    index = index_by_key(queries.upsert_search_index(spark, awkward_dir), "doc_id")

    assert set(index) == set(before) | set(winners)
    assert {entry.action for entry in index.values()} == {"created", "replaced", "kept"}
    for doc_id, entry in index.items():
        assert entry[KEY] == winners.get(doc_id)
        if doc_id in winners:
            assert entry.action == ("replaced" if doc_id in before else "created")
            check_document(entry.body, entry[KEY])
        else:
            assert (entry.action, entry.body) == ("kept", before[doc_id])


def test_index_upsert_is_idempotent(spark, small_dir, folder):
    records_df = read_table(spark, small_dir, "catalogue_records")
    stored_df = read_table(spark, small_dir, "stored_documents")
    index = VersionedTable(spark, folder, "doc_id")
    provenance = Provenance(folder, AS_OF)
    first_df, second_df = (
        publishing.upsert_index(records_df, stored_df, index, provenance)
        for _ in range(2)
    )
    assert to_multiset(first_df.drop("action")) == to_multiset(second_df.drop("action"))


def test_malformed_documents_are_quarantined_unchanged(spark, folder):
    # One synthetic truncated JSON body and one valid body.
    files = [("a.json", AS_OF, '{"id": "a'), ("b.json", AS_OF, "{}")]
    archive.validate_documents(make_df(spark, "stored_documents", files), folder)
    quarantined_df = spark.read.parquet(f"{folder}/readable=false").select(
        "file_name", "body"
    )
    assert to_multiset(quarantined_df) == to_multiset([("a.json", '{"id": "a')])


def test_sync_is_incremental_and_idempotent(spark, awkward_dir, folder, check_document):
    records_df = read_table(spark, awkward_dir, "catalogue_records")
    stored_df = read_table(spark, awkward_dir, "stored_documents")
    target = VersionedTable(spark, folder, "file_name")
    provenance = Provenance(folder, AS_OF)

    actions = index_by_key(
        archive.sync_documents(records_df, stored_df, target, provenance), "file_name"
    )
    before, after = (
        index_by_key(df[stored_df.columns], "file_name")
        for df in (stored_df, target.read())
    )
    assert {row.action for row in actions.values()} == {
        "add",
        "rewrite",
        "keep",
        "delete",
    }
    assert set(after) == {
        name for name, row in actions.items() if row.action != "delete"
    }
    for name, document in after.items():
        if actions[name].action == "keep":
            assert document == before[name]
        else:
            check_document(document.body, actions[name][KEY])

    rerun_provenance = replace(provenance, created_at=AS_OF.replace(year=2025))
    files_before_rerun = set(Path(folder).rglob("*"))
    rerun_df = archive.sync_documents(records_df, stored_df, target, rerun_provenance)
    assert set(Path(folder).rglob("*")) == files_before_rerun
    assert {row.action for row in rerun_df.collect()} == {"keep"}
    assert index_by_key(target.read()[stored_df.columns], "file_name") == after
