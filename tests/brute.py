"""Brute-force reference implementations and generators of small edge-case inputs."""

import random
from collections import Counter, defaultdict

import numpy as np


def random_edges(seed: int, n_vertices: int, n_edges: int) -> list[tuple[int, int]]:
    """Generate edges with duplicates and self-loops; about a third of endpoints are vertex 0."""
    rng = random.Random(seed)
    ids = [*range(-1, n_vertices - 3), 2**63 - 1, -(2**63)]

    def sample_endpoint() -> int:
        return 0 if rng.random() < 1 / 3 else rng.choice(ids)

    return [(sample_endpoint(), sample_endpoint()) for _ in range(n_edges)]


def random_files(seed: int, n_files: int) -> list[tuple[int, list[str]]]:
    """Generate files covering common words, many identical files, duplicate ids and empty files."""
    rng = random.Random(seed)
    files = [
        (-1, ["the", "w1"]),
        (n_files, []),
        (n_files + 1, ["alone"]),
        (1, ["w2", "the"]),
    ]
    for doc_id in range(n_files):
        common_words = [word for word in ("the", "", "of") if rng.random() < 0.3]
        words = common_words + [
            f"w{rng.randrange(2 * n_files)}" for _ in range(rng.randrange(6))
        ]
        files.append((doc_id, ["copy", "of", "it", "it"] if doc_id % 3 == 0 else words))
    return files


def successors(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
        adjacency.setdefault(dst, set())
    return dict(adjacency)


def neighbors(edges) -> dict:
    return successors([edge for a, b in edges if a != b for edge in ((a, b), (b, a))])


def shortest_distances(adjacency: dict, source) -> dict:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbor in adjacency.get(vertex, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[vertex] + 1
                queue.append(neighbor)
    return distances


def strong_components(edges) -> dict:
    adjacency = successors(edges)
    reachable = {
        vertex: set(shortest_distances(adjacency, vertex)) for vertex in adjacency
    }
    return {
        v: frozenset(w for w in reachable[v] if v in reachable[w]) for v in adjacency
    }


def rank_traps(edges) -> list[tuple]:
    distinct_edges, sinks = set(edges), []
    for scc in set(strong_components(edges).values()):
        edge_counts = Counter((src in scc, dst in scc) for src, dst in distinct_edges)
        if edge_counts[True, True] and not edge_counts[True, False]:
            sinks.append(
                (min(scc), len(scc), edge_counts[True, True], edge_counts[False, True])
            )
    return sinks


def bow_tie(edges) -> list[tuple]:
    sccs = strong_components(edges)
    core = min(sccs.values(), key=lambda scc: (-len(scc), min(scc)))
    graphs = successors([(b, a) for a, b in edges]), successors(edges), neighbors(edges)
    reachable = [
        core,
        *(shortest_distances(adjacency, min(core)) for adjacency in graphs),
        sccs,
    ]
    zones = dict(zip(("core", "in", "out", "attached", "apart"), reachable))
    vertex_zones = {
        v: next(name for name, members in zones.items() if v in members) for v in sccs
    }
    zone_sizes = Counter(vertex_zones.values())
    return [(vertex, zone, zone_sizes[zone]) for vertex, zone in vertex_zones.items()]


def core_numbers(edges) -> list[tuple]:
    adjacency = neighbors(edges)
    remaining_degrees = {v: len(nbrs) for v, nbrs in adjacency.items()}
    rows = []
    core = 0
    while remaining_degrees:
        vertex = min(remaining_degrees, key=remaining_degrees.get)
        core = max(core, remaining_degrees.pop(vertex))
        rows.append((vertex, len(adjacency[vertex]), core))
        for neighbor in adjacency[vertex] & remaining_degrees.keys():
            remaining_degrees[neighbor] -= 1
    return rows


def reference_pagerank(edges, iterations: int = 20, reset_prob: float = 0.15) -> dict:
    out_degree = Counter(src for src, _ in edges)
    ranks = {
        vertex: reset_prob if vertex == -1 else 0.0 for edge in edges for vertex in edge
    }
    for _ in range(iterations):
        contribs = defaultdict(float)
        for src, dst in edges:
            contribs[dst] += ranks[src] / out_degree[src]
        ranks.update(
            {v: reset_prob + (1 - reset_prob) * total for v, total in contribs.items()}
        )
    return ranks


def solve_exact_pagerank(edges) -> dict:
    adjacency = successors(edges)
    index = {vertex: i for i, vertex in enumerate(adjacency)}
    n = len(index)
    transitions = np.zeros((n, n))
    for vertex, targets in adjacency.items():
        rows = [index[target] for target in targets or index]
        transitions[rows, index[vertex]] = 1 / len(rows)
    return dict(
        zip(
            index, np.linalg.solve(np.eye(n) - 0.85 * transitions, np.full(n, 0.15 / n))
        )
    )


def compute_betweenness(edges) -> dict:
    adjacency = successors([(a, b) for a, b in edges if a != b])
    dist = {vertex: shortest_distances(adjacency, vertex) for vertex in adjacency}
    path_counts = {vertex: Counter({vertex: 1}) for vertex in adjacency}
    for source, levels in dist.items():
        for vertex, level in levels.items():
            for neighbor in adjacency[vertex]:
                if levels[neighbor] == level + 1:
                    path_counts[source][neighbor] += path_counts[source][vertex]
    return {
        v: sum(
            path_counts[s][v] * path_counts[v][t] / path_counts[s][t]
            for s in adjacency
            if s != v and v in dist[s]
            for t in dist[v]
            if t != v and dist[s][v] + dist[v][t] == dist[s][t]
        )
        + 0.0
        for v in adjacency
    }


def compute_recommendations(edges, k: int = 5) -> list[tuple]:
    follows = successors([(a, b) for a, b in edges if a != b])
    rows = []
    for vertex, followed in follows.items():
        path_counts = Counter(
            w for via in followed for w in follows[via] - followed - {vertex}
        )
        top_k = sorted(path_counts, key=lambda w: (-path_counts[w], w))[:k]
        rows += [(vertex, rank, w, path_counts[w]) for rank, w in enumerate(top_k, 1)]
    return rows


def modularity(edges, community: dict) -> float:
    adjacency = neighbors(edges)
    total_degree = sum(map(len, adjacency.values()))
    internal_degree = sum(
        community[v] == community[w] for v in adjacency for w in adjacency[v]
    )
    volumes = Counter(community[v] for v in adjacency for _ in adjacency[v])
    return internal_degree / total_degree - sum(
        (vol / total_degree) ** 2 for vol in volumes.values()
    )


class WordGraph:
    """Reference shared-word graph, built from ``(id, words)`` tuples by all-pairs comparison."""

    def __init__(self, files):
        self.words = defaultdict(set)
        self.sizes = Counter()
        for doc_id, words in files:
            self.words[doc_id].update(words)
            self.sizes[doc_id] += len(words)
        self.neighbors = {
            a: [
                b
                for b, other in self.words.items()
                if a != b and not words.isdisjoint(other)
            ]
            for a, words in self.words.items()
        }
        self.edges = [(a, b) for a, nbrs in self.neighbors.items() for b in nbrs]

    def total(self, doc_id: int) -> int:
        return sum(self.sizes[neighbor] for neighbor in self.neighbors[doc_id])

    def n_larger_source(self) -> int:
        return sum(self.sizes[a] > self.sizes[b] for a, b in self.edges)

    def averages(self) -> list[tuple]:
        return [
            (a, float(self.total(a) // len(nbrs)))
            for a, nbrs in self.neighbors.items()
            if nbrs
        ]

    def shared_word_edges(self) -> list[tuple]:
        return [(a, b, sorted(self.words[a] & self.words[b])) for a, b in self.edges]

    def link_impact(self) -> list[tuple]:
        doc_freq = Counter(word for words in self.words.values() for word in words)
        n_exclusive = Counter(
            shared[0] for *_, shared in self.shared_word_edges() if len(shared) == 1
        )
        return [
            (w, n, n * (n - 1) // 2, n_exclusive[w] // 2)
            for w, n in doc_freq.items()
            if n > 1
        ]

    def related(self, k: int = 5) -> list[tuple]:
        rows = []
        for a, nbrs in self.neighbors.items():
            n_shared = {b: len(self.words[a] & self.words[b]) for b in nbrs}
            jaccard = {
                b: n_shared[b] / len(self.words[a] | self.words[b]) for b in nbrs
            }
            top_k = sorted(nbrs, key=lambda b: (-jaccard[b], b))[:k]
            rows += [
                (a, rank, b, n_shared[b], jaccard[b]) for rank, b in enumerate(top_k, 1)
            ]
        return rows
