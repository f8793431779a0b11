"""Tests for readers and stored tables. The malformed lines and files here are synthetic."""

import gzip
from itertools import groupby
from pathlib import Path

import pytest

from linkloom.operators.graph import Graph
from linkloom.plans.sizing import BUCKET_BYTES, overridden
from linkloom.sources import named_files, versioned
from linkloom.sources.intake import MalformedInputError
from linkloom.sources.lines import read_edge_list, read_link_pairs
from linkloom.sources.parquet import load_graph, save_graph
from linkloom.sources.tables import Tables
from linkloom.sources.versioned import VersionedTable
from linkloom.sources.word_files import read_word_files
from tests.compare import assert_same_rows


def test_line_numbers_are_correct_across_splits_and_compression(spark, tmp_path):
    text = "".join(
        "broken\n" if n % 50 == 0 else f"{n}\t{-n}\r\n" for n in range(1, 301)
    )
    (tmp_path / "a b+c.txt").write_bytes(text.encode())
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"# note\n\n3 -3"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 400}):
        parsed = read_edge_list(spark, str(tmp_path))
    edges = [("a b+c.txt", n, n, -n) for n in range(1, 301) if n % 50]
    assert_same_rows(parsed.accepted, [*edges, ("packed.txt.gz", 3, 3, -3)])
    assert_same_rows(
        parsed.rejected, [("a b+c.txt", n, "broken") for n in range(50, 301, 50)]
    )


def test_incomplete_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    (tmp_path / "links.txt").write_text("a b\nalone\n\n")
    parsed = read_link_pairs(spark, str(tmp_path / "links.txt"))
    with pytest.raises(MalformedInputError, match="'line_no': 2"):
        parsed.admit(str(tmp_path / "strict"), strict=True)
    assert not (tmp_path / "strict").exists()
    assert_same_rows(parsed.admit(str(tmp_path / "out")), [("links.txt", 1, "a", "b")])
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert_same_rows(quarantine_df, [("links.txt", 2, "alone"), ("links.txt", 3, "")])


def test_read_word_files_includes_zero_byte_files(spark, tmp_path):
    input_dir = tmp_path / "wörds 100% +"
    input_dir.mkdir()
    contents = {
        "words_1.txt": "a\r\nb\n",
        "words_2.txt": "",
        "words_3.txt": "\n",
        "notes.txt": "",
    }
    for name, text in contents.items():
        (input_dir / name).write_bytes(text.encode())
    parsed = read_word_files(spark, str(input_dir))
    assert_same_rows(
        parsed.accepted.select("id", "words"), [(1, ["a\r", "b"]), (2, [""]), (3, [])]
    )
    assert_same_rows(parsed.rejected, [(f"file:{input_dir}/notes.txt", "")])


def test_hidden_word_files_are_read_without_listing_files_in_python(
    spark, tmp_path, monkeypatch
):
    names = [
        "words_1.txt",
        "_words_2.txt",
        "a b/c/.words_3.txt",
        "_SUCCESS",
        "_tmp/words_4.txt",
    ]
    for index, name in enumerate(names):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("w" * index)
    monkeypatch.setattr(type(spark.range(1)), "inputFiles", None)
    files = read_word_files(spark, str(tmp_path)).strict()
    assert_same_rows(files.select("id", "words"), [(1, [""]), (2, ["w"]), (3, ["ww"])])
    assert read_word_files(spark, str(tmp_path / "words_1.txt")).strict().count() == 1


def test_output_path_without_scheme_resolves_to_default_file_system(
    spark, tmp_path, monkeypatch
):
    def raise_with_location(location, batches):
        raise OSError(f"executor got {location}")

    monkeypatch.setattr(named_files, "_write", raise_with_location)
    files = spark.createDataFrame([("a.txt", "")], "name string, text string")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./mount", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        with pytest.raises(
            Exception, match="executor got viewfs://cluster/mount/words"
        ):
            named_files.write_named_files(files, "/mount/words")
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


@pytest.mark.parametrize(
    "name, reader", [("edge_lines", read_edge_list), ("link_lines", read_link_pairs)]
)
def test_text_file_input_matches_table_input(spark, small_dir, tmp_path, name, reader):
    tables = Tables(spark, small_dir)
    for file_name, lines in groupby(
        sorted(tables.read(name).collect()), lambda row: row.file_name
    ):
        (tmp_path / file_name).write_bytes(
            "".join(f"{row.line}\n" for row in lines).encode()
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        from_text = reader(spark, str(tmp_path))
    from_table = reader(spark, tables.path(name))
    assert_same_rows(from_text.accepted, from_table.accepted)
    assert_same_rows(from_text.rejected, from_table.rejected)


def test_word_file_directory_input_matches_table_input(spark, small_dir, tmp_path):
    tables = Tables(spark, small_dir)
    for row in tables.read("word_files").collect():
        (tmp_path / row.path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / row.path).write_bytes(row.text.encode())
    from_directory = read_word_files(spark, str(tmp_path)).accepted.select(
        "id", "words"
    )
    assert_same_rows(from_directory, tables.word_files())


def test_saved_graph_round_trips_and_is_not_overwritten(spark, make_edges, tmp_path):
    graph = Graph.from_edges(make_edges([(1, 2)]))
    save_graph(graph, str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        save_graph(Graph.from_edges(make_edges([])), str(tmp_path))
    assert_same_rows(load_graph(spark, str(tmp_path)).edges, [(1, 2)])


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), "key long, n long", ["key"])


def rows(table, values: dict):
    return table.spark.createDataFrame(list(values.items()), table.schema).coalesce(1)


def test_versioned_table_merges_appends_and_compacts(table, monkeypatch):
    monkeypatch.setattr(versioned, "COMMITS_PER_SNAPSHOT", 4)
    assert_same_rows(table.read(), [])
    table.publish(rows(table, {1: 1, 2: 2}))
    table.merge(rows(table, {2: 20, 3: 30}), deletes=rows(table, {1: 0, 9: 0}))
    table.append(rows(table, {1: 100}))
    table.add_counts(rows(table, {3: 3, 4: 4}), version=3)
    table.merge(rows(table, {}), deletes=rows(table, {2: 0}))
    assert_same_rows(table.read(before=2), {2: 20, 3: 30}.items())
    assert_same_rows(table.read(before=4), {1: 100, 2: 20, 3: 33, 4: 4}.items())
    assert_same_rows(table.read(), {1: 100, 3: 33, 4: 4}.items())
    assert all("4-snapshot" in name for name in table.read().inputFiles())


def test_small_commits_are_compacted_without_rewriting_large_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(versioned, "COMMITS_PER_SNAPSHOT", 3)
    expected = {key: key for key in range(20_000)}
    with overridden(spark, {BUCKET_BYTES.key: 30_000}):
        table.publish(spark.range(20_000).selectExpr("id AS key", "id AS n"))
        for key in (-1, -2, -3):
            table.append(rows(table, {key: 0}))
        table.merge(rows(table, {1: 10}), deletes=rows(table, {2: 0, -2: 0}))
        table.add_counts(rows(table, {1: 5, 2: 5, 3: 5}), version=5)
        table.append(rows(table, {-2: 7}))
    expected |= {-1: 0, -2: 7, -3: 0, 1: 15, 2: 5, 3: 8}
    assert_same_rows(table.read(), expected.items())
    assert_same_rows(
        table.matching(rows(table, {2: 0, 9: 0, -9: 0}), before=5), [(9, 9)]
    )
    assert len(list(Path(table.path).glob("*-snapshot-*"))) == 1


def test_commit_is_idempotent_and_rejects_stale_version(table):
    for _ in range(2):
        table.add_counts(rows(table, {1: 5}), version=7)
    assert_same_rows(table.read(), [(1, 5)])
    with pytest.raises(ValueError, match="past version 3"):
        table.append(rows(table, {2: 2}), version=3)


def test_partially_written_version_is_ignored_and_can_be_retried(table):
    table.publish(rows(table, {1: 1}))
    table.merge(rows(table, {1: 2}))
    next(Path(table.path).glob("*1-merge-*/_SUCCESS")).unlink()
    assert_same_rows(table.read(), [(1, 1)])
    table.merge(rows(table, {1: 3}), version=1)
    assert_same_rows(table.read(), [(1, 3)])
