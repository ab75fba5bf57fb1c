"""Tests for reading Parquet directories by row group. All file corruption is synthetic."""

from pathlib import Path
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from sigsieve.plans import application
from sigsieve.sources import event_files
from sigsieve.sources.event_files import EventFiles, make_tree_sink
from sigsieve.sources.row_groups import RowGroupReader
from sigsieve.sources.tables import create_literal_table
from tests.helpers import (
    assert_rows_equal,
    make_event,
    make_data_dir,
    get_single_run_dir,
    read_records,
    write_table,
)


def corrupt_column_chunk(
    path: Path, group_index: int, column: str = "yearweight"
) -> None:
    """Overwrite one column chunk in a row group, leaving the footer and all other data intact."""
    footer = pq.read_metadata(path)
    chunk = footer.row_group(group_index).column(footer.schema.names.index(column))
    start = chunk.dictionary_page_offset or chunk.data_page_offset
    content = bytearray(path.read_bytes())
    content[start : start + chunk.total_compressed_size] = (
        b"\xff" * chunk.total_compressed_size
    )
    path.write_bytes(content)


def make_data_dir_with_file_list(
    events_dir: Path, tiny: str, n_files: int, **tables
) -> str:
    """Move `events_dir` into a new data directory that lists a nominal tree for file IDs 0 to `n_files` - 1."""
    trees = [{"tree_name": "Nominal", "added_branches": []}]
    listing = [
        {"file_id": i, "file_path": f"/{i}.root", "damaged": False, "trees": trees}
        for i in range(n_files)
    ]
    data_dir = make_data_dir(
        events_dir.with_name("data"), tiny, ntuple_files=listing, **tables
    )
    Path(data_dir, "collisions.parquet").unlink()
    events_dir.rename(f"{data_dir}/collisions.parquet")
    return data_dir


@pytest.fixture
def folder(tmp_path):
    """Write a large file with file IDs 0-3 in 16 row groups, plus two small files with the rest of ID 3 and ID 4."""
    events = [make_event(i, file_id=min(i // 40, 3)) for i in range(170)]
    write_table(
        tmp_path / "é files", "collisions", events[:160], "large", row_group_size=10
    )
    write_table(tmp_path / "é files", "collisions", events[160:], "sequel [1]")
    write_table(
        tmp_path / "é files", "collisions", [make_event(170, file_id=4)], "other"
    )
    return tmp_path / "é files"


@pytest.fixture
def decoded(monkeypatch):
    """Record (file stem, row group index, partition ID) for each row group decoded only for validation."""
    decoded_groups = []
    original_decoded = RowGroupReader.decoded

    def spy_decoded(reader, groups):
        rows = (
            original_decoded(reader, groups)
            .select("file_path", "group_no", spark_partition_id())
            .collect()
        )
        decoded_groups.extend((Path(path).stem, *rest) for path, *rest in rows)
        return original_decoded(reader, groups)

    monkeypatch.setattr(RowGroupReader, "decoded", spy_decoded)
    return decoded_groups


def test_large_file_is_validated_in_parallel_and_rejected_if_last_row_group_is_corrupt(
    spark, folder, out, decoded
):
    corrupt_column_chunk(folder / "large.parquet", 15)
    source = EventFiles(spark, str(folder), out)
    source.check()
    assert (
        len({partition_id for name, _, partition_id in decoded if name == "large"}) >= 3
    )
    assert_rows_equal(
        source.files().select("status", "n_rows"),
        [("unreadable", 0), ("read", 10), ("read", 1)],
    )
    assert sorted(row.row_id for row in source.events().collect()) == list(
        range(160, 171)
    )


def test_valid_files_are_decoded_only_during_scoring(spark, tiny, folder, out, decoded):
    assert (
        application.apply_net_model(
            spark, make_data_dir_with_file_list(folder, tiny, 5), out, "net_linear"
        ).count()
        == 171
    )
    assert decoded == []


@pytest.mark.parametrize(
    ("n_listed", "n_entries"), [(5, [0, 0, 0, 10, 1]), (3, [0, 0, 0])]
)
def test_corrupt_last_row_group_excludes_file_from_output(
    spark, tiny, folder, out, decoded, n_listed, n_entries
):
    """The file is excluded whether or not the corrupt row group contains events selected for scoring."""
    corrupt_column_chunk(folder / "large.parquet", 15)
    rows = application.apply_net_model(
        spark, make_data_dir_with_file_list(folder, tiny, n_listed), out, "net_linear"
    ).collect()
    run_dir = get_single_run_dir(out, "applications")
    expected_ids = list(range(160, 160 + sum(n_entries)))
    assert sorted(row.row_id for row in rows) == expected_ids
    assert (
        sorted(
            row["row_id"] for row in read_records(run_dir / "scored_collisions.parquet")
        )
        == expected_ids
    )
    assert {
        row["file_id"]: row["n_entries"]
        for row in read_records(run_dir / "tree_status.parquet")
    } == dict(enumerate(n_entries))
    assert [
        Path(row["file_path"]).stem
        for row in read_records(f"{out}/problem_files.parquet")
    ] == ["large"]
    assert all(
        name != "other" and (name != "large" or group_index >= 12)
        for name, group_index, _ in decoded
    )


def test_corrupt_file_is_excluded_from_incremental_merged_and_directory_scoring(
    spark, tiny, folder
):
    corrupt_column_chunk(folder / "large.parquet", 15)
    data_dir = make_data_dir_with_file_list(folder, tiny, 5)
    summary = application.apply_in_instalments(
        spark, data_dir, model="net_linear", n_instalments=2
    )
    assert_rows_equal(summary.select("file_id", "n_rows"), [(3, 10), (4, 1)])
    merged_df = application.apply_in_turn(spark, data_dir, ["net_linear"])
    assert_rows_equal(
        merged_df.dropna().select("row_id"), [(i,) for i in range(160, 171)]
    )
    report = application.score_event_files(
        spark, data_dir, f"{data_dir}/collisions.parquet", model="net_linear"
    )
    assert_rows_equal(
        report.select("status", "n_rows"),
        [("unreadable", 0), ("scored", 10), ("scored", 1)],
    )


def test_file_list_prunes_scan_to_matching_files(
    spark, tiny, tmp_path, out, monkeypatch, decoded
):
    for i in range(100):
        events = [
            make_event(file_id, file_id=file_id) for file_id in (2 * i, 2 * i + 1)
        ]
        write_table(tmp_path / "files", "collisions", events, f"{i}*")
        # Corrupt the unlisted files so that any read beyond their footers shows up in problem_files.
        if 0 < i < 99:
            corrupt_column_chunk(tmp_path / f"files/{i}*.parquet", 0, "file_id")
    data_dir = make_data_dir_with_file_list(
        tmp_path / "files",
        tiny,
        200,
        file_lists=[{"list_id": 1, "csv_text": "/0.root,/199.root"}],
    )
    scanned_files, events = set(), EventFiles.events
    monkeypatch.setattr(
        EventFiles,
        "events",
        lambda self: scanned_files.update(events(self).inputFiles()) or events(self),
    )

    entries = application.apply_listed_files(spark, data_dir, out)
    assert_rows_equal(entries.select("status", "n_scored"), [("scored", 1)] * 2)
    assert {Path(unquote(path)).stem for path in scanned_files} == {"0*", "99*"}
    assert decoded == read_records(f"{out}/problem_files.parquet") == []


def test_reads_partitioned_input_when_selection_exceeds_named_files_limit(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(event_files, "NAMED_FILES", 1)
    events = [
        make_event(i, file_id=i % 3, tree_name=("Nominal", "a b/c")[i % 2])
        for i in range(12)
    ]
    pq.write_to_dataset(pa.Table.from_pylist(events), tmp_path / "files", ["tree_name"])
    trees = create_literal_table(
        spark, [(1, "a b/c")], "file_id bigint, tree_name string"
    )
    source = EventFiles(
        spark, str(tmp_path / "files"), out, file_ids=trees, is_partitioned=True
    )
    assert_rows_equal(
        source.entries().filter("file_id = 1"), [(1, "Nominal", 2), (1, "a b/c", 2)]
    )
    output_df = source.copy(
        make_tree_sink(f"{out}/copy"), lambda df: [df.join(trees, trees.columns)], trees
    )
    assert_rows_equal(output_df.select("row_id"), [(1,), (7,)])
