"""Check queries against plain Python reference implementations, independently of their SQL."""

import re
from collections import Counter, defaultdict
from datetime import date, timezone
from itertools import combinations

import pytest

from linkloom.queries import graph, ranking, structure, words
from linkloom.sources.tables import Tables
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    return lambda query: query(spark, odd_dir)


@pytest.fixture(scope="module")
def follows(tables) -> list:
    return [row for row in tables.read("follow_edges").collect() if None not in row[:2]]


@pytest.fixture(scope="module")
def edges(follows) -> list[tuple]:
    return [row[:2] for row in follows]


@pytest.fixture(scope="module")
def links(tables) -> set[tuple]:
    lines = (
        row.line.rstrip(" \t\n\v\f\r") for row in tables.read("link_lines").collect()
    )
    split_lines = (re.split(r"(?a)\s+", line) for line in lines)
    return {tuple(fields[:2]) for fields in split_lines if len(fields) > 1}


@pytest.fixture(scope="module")
def accounts(tables) -> dict:
    accounts_by_id = {
        row.account_id: row.asDict() for row in tables.read("accounts").collect()
    }
    return defaultdict(lambda: defaultdict(type(None)), accounts_by_id)


def normalize_region(account: dict) -> str:
    return (account["home_region"] or "").strip(" ").lower() or "unknown"


def test_triplet_and_vertex_operators(run, follows, accounts):
    triplets = [
        (*row[:3], *(accounts[vertex]["n_words"] for vertex in row[:2]))
        for row in follows
    ]
    mapped = [(*edge, None if None in (a, b) else b - a) for *edge, a, b in triplets]
    filtered = [
        (src, dst, a, b)
        for src, dst, _, a, b in triplets
        if None not in (a, b) and a > b
    ]
    assert_same_rows(run(graph.map_triplets), mapped)
    assert_same_rows(run(graph.filter_triplets), filtered)
    out_degrees = Counter(row.src for row in follows)
    joined = [
        (key, out_degrees[key])
        for key, row in accounts.items()
        if row["account_id"] is not None
    ]
    assert_same_rows(run(graph.outer_join_vertices).select("id", "out_degree"), joined)


def test_rank_contributions(run, links):
    out_degrees = Counter(src for src, _ in links)
    ranks = dict.fromkeys(out_degrees, 1.0)
    for _ in range(20):
        contribs = [
            (src, dst, ranks[src] / out_degrees[src])
            for src, dst in links
            if src in ranks
        ]
        contrib_sums = defaultdict(float)
        for _, dst, contrib in contribs:
            contrib_sums[dst] += contrib
        ranks = {page: 0.15 + 0.85 * total for page, total in contrib_sums.items()}
    expected = [
        (src, dst, contrib, contrib / contrib_sums[dst])
        for src, dst, contrib in contribs
    ]
    assert_same_rows(run(ranking.rank_contributions), expected)


def test_weighted_pagerank(run, follows):
    weighted_edges = [row[:3] for row in follows if (row.weight or 0) > 0]
    out_weights = Counter()
    for src, _, weight in weighted_edges:
        out_weights[src] += weight
    ranks = {vertex: 1.0 for edge in weighted_edges for vertex in edge[:2]}
    for _ in range(20):
        prev_ranks = ranks
        ranks = dict.fromkeys(ranks, 0.15)
        for src, dst, weight in weighted_edges:
            ranks[dst] += 0.85 * prev_ranks[src] * weight / out_weights[src]
    assert_same_rows(run(ranking.pagerank_weighted), ranks.items())


def test_pagerank_by_quarter(run, follows):
    edge_times = [
        ((src, dst), ts.astimezone(timezone.utc)) for src, dst, _, ts in follows if ts
    ]
    edge_quarters = [
        (edge, date(ts.year, ts.month - (ts.month - 1) % 3, 1))
        for edge, ts in edge_times
    ]
    expected = [
        (quarter, *vertex_rank)
        for quarter in {start for _, start in edge_quarters}
        for vertex_rank in brute.reference_pagerank(
            [edge for edge, start in edge_quarters if start <= quarter]
        ).items()
    ]
    assert_same_rows(run(ranking.pagerank_by_quarter), expected)


def test_pagerank_top_by_region(run, edges, accounts):
    ranks = brute.reference_pagerank(edges)
    region_counts = Counter()
    expected = []
    for vertex in sorted(ranks, key=lambda vertex: (-round(ranks[vertex], 6), vertex)):
        region_counts[region := normalize_region(accounts[vertex])] += 1
        if region_counts[region] <= 10:
            handle = accounts[vertex]["handle"]
            expected.append(
                (region, region_counts[region], vertex, handle, ranks[vertex])
            )
    assert_same_rows(run(ranking.pagerank_top_by_region), expected)


def test_region_flows(run, edges, accounts):
    sources, out_counts = defaultdict(list), Counter()
    for src, dst in set(edges):
        sources[
            normalize_region(accounts[src]), normalize_region(accounts[dst])
        ].append(src)
        out_counts[normalize_region(accounts[src])] += 1
    expected = [
        (a, b, len(ids), len(set(ids)), len(ids) / out_counts[a])
        for (a, b), ids in sources.items()
    ]
    assert_same_rows(run(structure.region_flows), expected)


def test_host_link_graph(run, links):
    sources = defaultdict(list)
    for link in links:
        hosts = [re.match("https?://([^/:?#]*)", page) for page in link]
        if all(hosts):
            sources[tuple(host[1].encode().lower().decode() for host in hosts)].append(
                link[0]
            )
    expected = [
        (*hosts, len(pages), len(set(pages))) for hosts, pages in sources.items()
    ]
    assert_same_rows(run(structure.host_link_graph), expected)


def test_label_propagation(run, edges):
    adjacency = brute.neighbors(edges)
    labels = {vertex: vertex for vertex in adjacency}
    for _ in range(10):
        votes = {
            vertex: Counter(map(labels.get, neighbors))
            for vertex, neighbors in adjacency.items()
        }
        labels = {
            vertex: max(sorted(counts), key=counts.get)
            for vertex, counts in votes.items()
        }
    community_sizes = Counter(labels.values())
    expected = [
        (vertex, label, community_sizes[label]) for vertex, label in labels.items()
    ]
    assert_same_rows(run(structure.label_propagation), expected)


def test_landmark_ego_networks(run, tables, edges):
    adjacency, expected = brute.neighbors(edges), []
    for landmark, _ in tables.read("landmarks").collect():
        neighbors = adjacency.get(landmark, set())
        n_internal_edges = (
            sum(len(adjacency[vertex] & neighbors) for vertex in neighbors) // 2
        )
        n_boundary_edges = sum(
            len(adjacency[vertex] - neighbors - {landmark}) for vertex in neighbors
        )
        expected.append((landmark, len(neighbors), n_internal_edges, n_boundary_edges))
    assert_same_rows(run(structure.landmark_ego_networks), expected)


def test_edge_neighbor_overlap(run, edges):
    adjacency = brute.neighbors(edges)
    edge_set = set(edges)
    expected = [
        (
            a,
            b,
            n := len(adjacency[a] & adjacency[b]),
            n / len(adjacency[a] | adjacency[b]),
            {(a, b), (b, a)} <= edge_set,
        )
        for a in adjacency
        for b in adjacency[a]
        if a < b
    ]
    assert_same_rows(run(structure.edge_neighbor_overlap), expected)


def test_rare_word_graph(run, tables):
    postings = defaultdict(set)
    shared_words = defaultdict(list)
    for doc_id, text in tables.read("documents").collect():
        for word in re.findall("[^ \t\r\n]+", text or ""):
            postings[word].add(doc_id)
    for word, doc_ids in postings.items():
        for pair in combinations(sorted(doc_ids), 2) if len(doc_ids) <= 20 else ():
            shared_words[pair].append((len(doc_ids), word))
    expected = [
        (*pair, len(matches), min(matches)[1]) for pair, matches in shared_words.items()
    ]
    assert_same_rows(run(words.prose_rare_word_graph), expected)


def test_crawl_bow_tie(run, links):
    assert_same_rows(run(structure.crawl_bow_tie), brute.bow_tie(links))
