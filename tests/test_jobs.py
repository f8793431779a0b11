"""End-to-end tests for batch jobs, from input files to reports and stores. All input is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from linkloom.cli import main
from linkloom.jobs import ranking
from linkloom.jobs.loading import missing_numbers_table, stale_files_table
from linkloom.jobs.stored_graph import EdgeStore, VertexStore
from linkloom.jobs.stored_words import WordGraphStore
from linkloom.operators.pagerank import JoinRankRunner
from linkloom.plans.sizing import BUCKET_BYTES, overridden
from linkloom.sources import schemas
from linkloom.sources.parquet import load_graph
from linkloom.sources.versioned import VersionedTable
from linkloom.sources.word_files import read_word_files
from tests import brute
from tests.compare import assert_same_rows

SEPARATOR_LINE = "-" * 62
EARLY = datetime(2026, 1, 1)
LATE = datetime(2026, 1, 2)


def run(*args) -> int:
    return main([str(arg) for arg in args])


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for part in output_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]


@pytest.fixture
def word_folder(tmp_path) -> Path:
    words_dir = tmp_path / "words"
    words_dir.mkdir()
    texts = {
        "1": "a\nb\nc\n",
        "2": "a\n",
        "02": "é\r\n",
        "4": "",
        "5": "\nb\n",
        "x": "a\n" * 9,
    }
    for doc_id, text in texts.items():
        (words_dir / f"words_{doc_id}.txt").write_bytes(text.encode())
    return words_dir


@pytest.fixture
def saved(spark, tmp_path):
    def write_parquet(name: str, rows: list, schema: str) -> Path:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return tmp_path / name

    return write_parquet


def test_missing_input_argument_prints_usage(capsys):
    with pytest.raises(SystemExit, match="2"):
        run("rank-links")
    assert "usage: linkloom rank-links" in capsys.readouterr().err


def test_nonexistent_input_path_is_reported(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("rank-links", tmp_path / "nowhere", tmp_path / "out")
    assert f"does not exist: file:{tmp_path}/nowhere\n" in capsys.readouterr().err


def test_query_command_writes_result(spark, tiny_dir, tmp_path):
    assert run("query", "graph_summary", tiny_dir, "--output", tmp_path / "out") == 0
    assert spark.read.parquet(str(tmp_path / "out")).first().n_edges > 0


def test_resumable_pagerank_can_run_additional_iterations(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("1 2\n2 1\nbroken\n")
    for iterations in (1, 3):
        assert (
            run("rank-edges-resumably", tmp_path / "edges.txt", tmp_path, iterations)
            == 0
        )
    ranks = VersionedTable(spark, str(tmp_path / "ranks"), ranking.RANKS_SCHEMA).read()
    assert_same_rows(ranks, [(1, 1 - 0.85**3), (2, 1 - 0.85**3)])


def test_rank_reports(spark, tmp_path, capsys):
    input_path = tmp_path / "edges.txt"
    input_path.write_text("1 2\n01 2\nbroken\n")
    assert run("rank-links", input_path, tmp_path / "links", 1) == 0
    assert read_output_lines(tmp_path / "links" / "report") == [
        f"2 has rank: {0.15 + 0.85 * 2}."
    ]
    assert (
        run("rank-edges", input_path, tmp_path / "edges", 2, "--reset-prob", 0.0005)
        == 0
    )
    report = sorted(read_output_lines(tmp_path / "edges" / "report"))
    assert report == ["1 has rank: 0.0.", "2 has rank: 5.0E-4."]
    assert run("rank-edges", input_path, tmp_path / "strict", "--strict") == 1
    assert "broken" in capsys.readouterr().err


def test_word_graph_and_reports(spark, word_folder, tmp_path):
    assert run("word-graph-report", word_folder, tmp_path / "out") == 0
    assert read_output_lines(tmp_path / "out" / "edges") == [
        SEPARATOR_LINE,
        "NUMBER OF EDGES = 3",
        SEPARATOR_LINE,
    ]
    assert read_output_lines(tmp_path / "out" / "popular") == [
        SEPARATOR_LINE,
        "MOST POPULAR VERTEX ID = 1",
        SEPARATOR_LINE,
    ]
    assert sorted(read_output_lines(tmp_path / "out" / "average")) == [
        f"Vertex ID: {vertex_id} Average Number of Words: {average}"
        for vertex_id, average in {1: 2.0, 2: 3.0, 4: 2.0, 5: 2.0}.items()
    ]
    assert run("word-graph", word_folder, tmp_path / "graph") == 0
    graph = load_graph(spark, str(tmp_path / "graph"))
    assert_same_rows(
        graph.edges.filter("src < dst"), [(1, 2, ["a"]), (1, 5, ["b"]), (4, 5, [""])]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "graph" / "repeated_ids")), [(2, 2)]
    )
    assert spark.read.parquet(str(tmp_path / "graph" / "quarantine")).count() == 1
    assert run("popular-vertices", word_folder, tmp_path / "strict", "--strict") == 1


def test_selected_files_are_copied_unchanged(spark, word_folder, tmp_path):
    staging_dir = tmp_path / "staged"
    for n in (1, 4):
        assert run("select-documents", word_folder, staging_dir, n) == 0
    expected_names = ["words_02.txt", "words_1.txt", "words_2.txt", "words_4.txt"]
    copied = {path.name: path.read_bytes() for path in staging_dir.glob("words_*")}
    assert copied == {
        name: (word_folder / name).read_bytes() for name in expected_names
    }
    assert_same_rows(missing_numbers_table(spark, str(staging_dir)).read(), [(3,)])
    assert read_word_files(spark, str(staging_dir)).strict().count() == 4
    (word_folder / "words_1.txt").write_text("other")
    with pytest.raises(Exception, match="exists with other content"):
        run("select-documents", word_folder, staging_dir)


def test_stale_files_are_reported_but_not_deleted(spark, word_folder, tmp_path):
    staging_dir = tmp_path / "staged"
    for n, expected_stale in ((4, []), (2, [("words_4.txt",)])):
        assert run("select-documents", word_folder, staging_dir, n) == 0
        assert_same_rows(
            stale_files_table(spark, str(staging_dir)).read(), expected_stale
        )
    assert (staging_dir / "words_4.txt").exists()


@pytest.mark.parametrize(
    "command, figures",
    [
        ("rank-to-convergence", ["iterations", "last_change"]),
        ("find-communities", ["modularity"]),
        ("score-follow-offers", ["area_under_roc"]),
        ("score-spam-accounts", ["area_under_roc"]),
        ("label-topics", ["accuracy"]),
    ],
)
def test_job_writes_metrics_report(spark, small_dir, tmp_path, command, figures):
    assert run(command, small_dir, tmp_path) == 0
    (report,) = spark.read.parquet(str(tmp_path / "report")).collect()
    assert list(report.asDict()) == figures and 0 < report[-1] <= 1


def test_encode_links_writes_valid_edge_list(spark, tmp_path):
    (tmp_path / "links.txt").write_text("b a\nb a\na B\n")
    assert run("encode-links", tmp_path / "links.txt", tmp_path / "out") == 0
    assert sorted(read_output_lines(tmp_path / "out" / "edge_list")) == ["1\t0", "2\t1"]
    assert run("audit-edges", tmp_path / "out" / "edge_list", tmp_path / "out") == 0
    audit = spark.read.parquet(str(tmp_path / "out" / "audit"))
    assert_same_rows(audit.groupBy().sum("n_edges", "n_malformed"), [(2, 0)])


def test_pagerank_resumes_only_from_matching_committed_checkpoint(
    make_edges, tmp_path, monkeypatch
):
    pairs = brute.random_edges(1, 10, 30)
    step_calls = []
    original_step = JoinRankRunner.step
    monkeypatch.setattr(
        JoinRankRunner,
        "step",
        lambda *args: step_calls.append(1) or original_step(*args),
    )

    def run_and_count_steps(
        iteration: int, edges=pairs, reset_prob: float = 0.15
    ) -> int:
        step_calls.clear()
        job = ranking.CheckpointedPageRank(make_edges(edges), str(tmp_path), reset_prob)
        ranks = job.run_to(iteration, save_every=2)
        assert_same_rows(
            ranks, brute.reference_pagerank(edges, iteration, reset_prob).items()
        )
        return len(step_calls)

    assert [run_and_count_steps(2), run_and_count_steps(3), run_and_count_steps(3)] == [
        2,
        1,
        0,
    ]
    next(tmp_path.glob("progress/*/*3-snapshot-*/_SUCCESS")).unlink()
    assert [run_and_count_steps(4), run_and_count_steps(3)] == [2, 1]
    assert [
        run_and_count_steps(2, reset_prob=0.5),
        run_and_count_steps(2, edges=pairs[1:]),
    ] == [2, 2]


def test_reranking_deletes_ranks_of_removed_vertices(spark, make_edges, tmp_path):
    change_rows = [(1, 1, 2, "remove", EARLY, LATE), (2, 3, 4, "add", EARLY, LATE)]
    changes = spark.createDataFrame(
        [*change_rows, (3, 8, 9, "remove", EARLY, LATE)], schemas.EDGE_CHANGES_SCHEMA
    )
    ranks = ranking.rerank_after_changes(
        make_edges([(1, 2), (2, 3)]), changes, str(tmp_path)
    )
    assert_same_rows(
        ranks, [(1, 0.0, None), (2, 0.15, 0.0), (3, 0.2775, 0.15), (4, None, 0.2775)]
    )
    ranks_table = VersionedTable(
        spark, str(tmp_path / "ranks"), ranking.RANKS_SCHEMA, ["id"]
    )
    assert_same_rows(ranks_table.read(), [(2, 0.0), (3, 0.15), (4, 0.2775)])


def test_vertex_merge_is_idempotent_and_handles_out_of_order_updates(
    spark, saved, tmp_path
):
    account_rows = [(account_id, None, None, 1, None, None) for account_id in (1, 1, 2)]
    accounts_path = saved("accounts", account_rows, schemas.ACCOUNTS_SCHEMA)
    rows = [
        (1, 1, 10, LATE),
        (2, 1, 20, LATE),
        (3, 9, 5, LATE),
        *[(4, 2, None, LATE)] * 2,
    ]
    newer_path = saved("newer", rows, schemas.ACCOUNT_UPDATES_SCHEMA)
    older_path = saved("older", [(5, 1, 99, EARLY)], schemas.ACCOUNT_UPDATES_SCHEMA)
    for updates_path in (newer_path, newer_path, older_path):
        assert (
            run(
                "merge-vertex-updates",
                updates_path,
                tmp_path / "store",
                "--initial",
                accounts_path,
            )
            == 0
        )
    store = VertexStore(spark, str(tmp_path / "store"))
    assert_same_rows(store.table.read().drop("updated_at"), [(1, 20, 2), (2, 1, None)])
    quarantined = store.quarantine.read().select("update_id", "reason")
    assert_same_rows(quarantined, [(3, "unknown account"), (4, "incomplete")])


def test_late_arriving_add_does_not_restore_removed_edge(spark, saved, tmp_path):
    edges_path = saved(
        "edges",
        [(src, 2, 1, None) for src in (1, 2, None)],
        schemas.FOLLOW_EDGES_SCHEMA,
    )
    rows = [(5, 1, 2, "remove"), (6, 3, 3, "add"), (7, 4, 4, "ADD"), (8, 4, 4, None)]
    newer_path = saved(
        "newer", [(*row, LATE, LATE) for row in rows], schemas.EDGE_CHANGES_SCHEMA
    )
    older_path = saved(
        "older", [(9, 1, 2, "add", EARLY, LATE)], schemas.EDGE_CHANGES_SCHEMA
    )
    for changes_path in (newer_path, newer_path, older_path):
        assert (
            run(
                "merge-edge-changes",
                changes_path,
                tmp_path / "store",
                "--initial",
                edges_path,
            )
            == 0
        )
    store = EdgeStore(spark, str(tmp_path / "store"))
    assert_same_rows(store.present().drop("changed_at"), [(2, 2, None), (3, 3, 6)])
    assert_same_rows(store.quarantine.read().select("change_id"), [(7,), (8,)])


def test_incremental_word_graph_matches_full_rebuild(spark, saved, tmp_path):
    texts = {"1": "a\nb", "2": "a", "02": "c", "3": "b\nc", "4": "a"}
    rows = [(f"words_{doc_id}.txt", text, LATE) for doc_id, text in texts.items()]
    initial_path = saved("files.parquet", rows, schemas.WORD_FILES_SCHEMA)
    edits = [
        ("02", None, LATE),
        ("02", "a", EARLY),
        ("4", None, EARLY),
        ("5", "c", EARLY),
    ]
    rows = [
        (change_id, f"words_{doc_id}.txt", text, ts)
        for change_id, (doc_id, text, ts) in enumerate(edits)
    ]
    changes_path = saved("changes", rows * 2, schemas.WORD_FILE_CHANGES_SCHEMA)
    expected = brute.WordGraph([(1, "ab"), (2, "a"), (3, "bc"), (5, "c")])
    for simulate_failed_edge_commit in (True, False):
        assert (
            run(
                "merge-file-changes",
                changes_path,
                tmp_path / "store",
                "--initial",
                initial_path,
            )
            == 0
        )
        graph = WordGraphStore(spark, str(tmp_path / "store")).graph()
        assert_same_rows(graph.edges, expected.shared_word_edges())
        assert_same_rows(graph.vertices, expected.sizes.items())
        if simulate_failed_edge_commit:
            next(tmp_path.glob("store/edges/*1-merge-*/_SUCCESS")).unlink()


def test_single_file_batch_reads_only_affected_buckets(spark, tmp_path, monkeypatch):
    files = spark.range(6_000).selectExpr(
        "concat('words_', id, '.txt') AS path",
        "concat(md5(string(id div 2)), '\\n') AS text",
    )
    store = WordGraphStore(spark, str(tmp_path))
    original_scan = VersionedTable._scan
    scanned_dirs = set()
    with overridden(spark, {BUCKET_BYTES.key: 16_000}):
        store.load(files)

    def spy_scan(*args, **kwargs):
        df = original_scan(*args, **kwargs)
        scanned_dirs.update(
            Path(uri.removeprefix("file://")).parent for uri in df.inputFiles()
        )
        return df

    monkeypatch.setattr(VersionedTable, "_scan", spy_scan)
    change_rows = [(1, "words_9.txt", files.first().text, LATE)]
    changed_edges = store.apply(
        spark.createDataFrame(change_rows, schemas.WORD_FILE_CHANGES_SCHEMA)
    )
    assert_same_rows(changed_edges.select("src", "dst"), [(0, 9), (1, 9), (8, 9)])
    for table in ("files", "postings", "edges"):
        bucket_dirs = set(tmp_path.glob(f"{table}/*/bucket=*"))
        assert len(bucket_dirs) >= 8 and len(bucket_dirs & scanned_dirs) == 1


def test_missing_postings_are_backfilled_on_next_batch(spark, tmp_path):
    store = WordGraphStore(spark, str(tmp_path))
    store.load(
        spark.createDataFrame([("words_1.txt", "a")], "path string, text string")
    )
    store.corpus.postings.path = str(tmp_path / "none-yet")
    changes = spark.createDataFrame(
        [(1, "words_2.txt", "a", LATE)], schemas.WORD_FILE_CHANGES_SCHEMA
    )
    assert_same_rows(store.apply(changes), [(1, 2, None, ["a"])])
