"""A semi-Markov conditional random field over token spans (Sarawagi and Cohen 2004).

A labelling splits a text into typed segments of bounded length and outside tokens, which belong to
no segment. Each segment is scored as a whole from hashed features such as its shape, digit count
and checksum, so boundaries and types are predicted jointly. A transition matrix scores the types
of directly adjacent segments; outside tokens score 0.
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from linkloom.llm.spans import GOLDEN_GAMMA, mix64, lengths_to_offsets

TOKEN_PATTERN = re.compile(r"[0-9]+|[\[(](?:at|dot)[\])]|[^\W\d_]+|\S")
# Every segment must contain a match of this pattern.
ANCHOR_PATTERN = r"[0-9@]|[\[(]at[\])]"
DEOBFUSCATION_MAP = {"[at]": "@", "(at)": "@", "[dot]": ".", "(dot)": "."}
MAX_SEGMENT_TOKENS = 16
FEATURE_BITS = 17
TOKENS_PER_STEP = 4_096
BATCH_SIZE = 32
DOUBLED_DIGITS = str.maketrans("0123456789", "0246813579")
GLUED, SPACED, APART = range(3)
# Per-token attributes. Those from ``number`` onward are summed over each segment.
TOKEN_ATTRIBUTES = (
    "snippet start end gap shape word opens number letters digits large at dot spaced apart"
).split()

# (start, end, kind), with offsets in code points.
Span = tuple[int, int, str]


def luhn_sum(digits: str, n_following: int = 0) -> int:
    """Return the Luhn checksum contribution of ``digits`` when ``n_following`` digits follow."""
    plain, doubled = digits[::-2], digits[-2::-2]
    if n_following % 2:
        plain, doubled = doubled, plain
    return sum((plain + doubled.translate(DOUBLED_DIGITS)).encode()) - ord("0") * len(
        digits
    )


def _extract_token_attributes(snippet_idx: int, snippet: str) -> Iterator[tuple]:
    """Yield each token's ``TOKEN_ATTRIBUTES``, followed by its Luhn sums for both parities."""
    prev_end, prev_obfuscated = None, False
    for match in TOKEN_PATTERN.finditer(snippet):
        token, (start, end) = DEOBFUSCATION_MAP.get(match[0], match[0]), match.span()
        separator = "\n" if prev_end is None else snippet[prev_end:start]
        gap = {"": GLUED, " ": SPACED}.get(separator, APART)
        if gap == SPACED and (prev_obfuscated or token != match[0]):
            gap = GLUED
        prev_end, prev_obfuscated = end, token != match[0]
        digits = token if "0" <= token[0] <= "9" else ""
        is_alpha = token[0].isalpha()
        shape = "9" * min(len(digits), 20) or ("a" if is_alpha else token)
        word = token.lower() if is_alpha else shape
        yield (
            *(
                snippet_idx,
                start,
                end,
                gap,
                zlib.crc32(shape.encode()),
                zlib.crc32(word.encode()),
            ),
            *(
                bool(digits or is_alpha or token in "+("),
                bool(digits),
                is_alpha,
                len(digits),
            ),
            *((len(digits), digits) > (3, "255"), token == "@", token == "."),
            *(gap == SPACED, gap == APART, luhn_sum(digits), luhn_sum(digits, 1)),
        )


class TokenSequence:
    """The concatenated tokens of a batch of snippets, with padding around each snippet."""

    def __init__(self, snippets: Sequence[str]):
        padding = (
            *(
                {"snippet": -1, "gap": APART, "apart": 1}.get(name, 0)
                for name in TOKEN_ATTRIBUTES
            ),
            0,
            0,
        )

        def iter_rows() -> Iterator[tuple]:
            for snippet_idx, snippet in enumerate(snippets):
                yield from (padding, padding)
                yield from _extract_token_attributes(snippet_idx, snippet)
            yield from [padding] * (MAX_SEGMENT_TOKENS + 2)

        *columns, luhn_even, luhn_odd = np.fromiter(
            iter_rows(), (np.int64, len(padding))
        ).T
        self.trait = dict(zip(TOKEN_ATTRIBUTES, columns))
        self._before = {
            name: lengths_to_offsets(self.trait[name])
            for name in TOKEN_ATTRIBUTES[TOKEN_ATTRIBUTES.index("number") :]
        }
        parity = self._before["digits"][1:] % 2
        self._luhn = np.stack(
            [
                lengths_to_offsets(np.where(parity == p, luhn_even, luhn_odd))
                for p in (0, 1)
            ]
        )

    def __len__(self) -> int:
        return len(self.trait["start"]) - MAX_SEGMENT_TOKENS - 2

    def segments(
        self, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(firsts, stops, features)`` for candidate segments starting in ``[low, high)``.

        A candidate contains an anchor, ends in letters or digits, and has no internal whitespace
        other than single spaces.
        """
        attrs, prefix_sums = self.trait, self._before
        first = (
            low + np.flatnonzero(attrs["opens"][low : min(high, len(self))])[:, None]
        )
        last = first + np.arange(MAX_SEGMENT_TOKENS)
        has_anchor = (
            sum(
                prefix_sums[name][last + 1] - prefix_sums[name][first]
                for name in ("number", "at")
            )
            > 0
        )
        is_contiguous = (
            prefix_sums["apart"][last + 1] == prefix_sums["apart"][first + 1]
        )
        is_valid = (
            has_anchor
            & is_contiguous
            & (attrs["number"][last] + attrs["letters"][last] > 0)
        )
        token_hashes = _hash_features(
            attrs["shape"][last], attrs["gap"][last] * (last > first), last - first
        )
        shape_hash = token_hashes.cumsum(axis=1)[is_valid]
        first, stop = np.broadcast_to(first, last.shape)[is_valid], last[is_valid] + 1

        counts = {name: sums[stop] - sums[first] for name, sums in prefix_sums.items()}
        n_spaces = np.minimum(
            prefix_sums["spaced"][stop] - prefix_sums["spaced"][first + 1], 4
        )
        parity = prefix_sums["digits"][stop] % 2
        passes_luhn = (self._luhn[parity, stop] - self._luhn[parity, first]) % 10 == 0
        n_digits = np.minimum(counts["digits"], 24)
        n_words = np.minimum(counts["letters"], 3)

        def get_context_features(boundary: np.ndarray, direction: int) -> tuple:
            """Return features for how the next two tokens on one side attach to the segment."""
            neighbor = boundary + direction
            gap, next_gap = (
                attrs["gap"][pos + (direction > 0)] for pos in (boundary, neighbor)
            )
            continues = (next_gap == GLUED) & (attrs["opens"][neighbor + direction] > 0)
            neighbor_shape = np.where(
                attrs["number"][neighbor], 1, attrs["shape"][neighbor]
            )
            return gap, neighbor_shape * (gap == GLUED), continues & (gap == GLUED)

        templates = [
            (np.zeros_like(first),),
            (stop - first,),
            (shape_hash,),
            (n_digits, n_words),
            ((14 <= n_digits) & (n_digits <= 19), passes_luhn, n_words),
            (counts["at"], counts["dot"] > 0, n_spaces),
            (n_words, counts["number"], n_spaces),
            (n_words, counts["number"], counts["dot"], counts["large"] > 0),
            (attrs["shape"][first], attrs["gap"][first + 1]),
            (
                attrs["shape"][stop - 1],
                attrs["gap"][stop - 1],
                attrs["shape"][stop - 2] * counts["at"],
            ),
            get_context_features(first, -1),
            get_context_features(stop - 1, 1),
            (attrs["shape"][first - 1],),
            (attrs["shape"][stop],),
            (
                np.where(
                    attrs["letters"][first - 1], *attrs["word"][[first - 1, first - 2]]
                ),
            ),
        ]
        feature_hashes = [
            _hash_features(np.full(len(first), i), *values)
            for i, values in enumerate(templates)
        ]
        return (
            first,
            stop,
            (np.column_stack(feature_hashes) >> 64 - FEATURE_BITS).astype(np.int32),
        )


def _hash_features(*values: np.ndarray) -> np.ndarray:
    combined = np.zeros(values[0].shape, np.uint64)
    for value in values:
        combined = mix64(combined + GOLDEN_GAMMA + value.astype(np.uint64))
    return combined


@dataclass(frozen=True)
class SpanModel:
    """Semi-CRF parameters for the segment types in ``kinds``.

    ``weights[feature, type]`` holds feature weights and ``adjacent[type, next_type]`` holds
    transition scores.
    """

    kinds: tuple[str, ...]
    weights: np.ndarray
    adjacent: np.ndarray

    def decode(self, snippets: Sequence[str]) -> list[list[Span]]:
        """Return the spans of the highest-scoring labelling of each snippet."""
        tokens = TokenSequence(snippets)
        predictions = [[] for _ in snippets]
        # Prune segments that cannot score above 0 even with the best transitions on both sides:
        # labelling their tokens as outside scores at least as well.
        min_score = -self.adjacent.clip(0).max(axis=0) - self.adjacent.clip(0).max(
            axis=1
        )
        candidates = []
        for offset in range(0, len(tokens), TOKENS_PER_STEP):
            firsts, stops, features = tokens.segments(offset, offset + TOKENS_PER_STEP)
            scores = self.weights[features].sum(axis=1)
            rows, kinds = np.nonzero(scores > min_score)
            columns = firsts[rows], stops[rows], kinds, scores[rows, kinds]
            candidates += zip(*(column.tolist() for column in columns))
        snippet_ids, starts, ends = (
            tokens.trait[name] for name in TOKEN_ATTRIBUTES[:3]
        )
        for first, stop, kind in viterbi_decode(candidates, self.adjacent):
            predictions[snippet_ids[first]].append(
                (int(starts[first]), int(ends[stop - 1]), self.kinds[kind])
            )
        return predictions


def viterbi_decode(
    candidates: list[tuple], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return the semi-Markov Viterbi path through ``(first, stop, type, score)`` candidates.

    Candidates must be sorted by ``first``. Each partial path is stored as its score and a linked
    list of its segments.
    """
    best_outside, best_by_end = (0.0, None), {}

    def max_by_score(left: tuple, right: tuple) -> tuple:
        return right if right[0] > left[0] else left

    for first, stop, kind, score in candidates:
        for expired_key in [key for key in best_by_end if key[0] < first]:
            best_outside = max_by_score(best_outside, best_by_end.pop(expired_key))
        best_prefix = best_outside
        for prev_kind in range(len(transitions)):
            if path := best_by_end.get((first, prev_kind)):
                best_prefix = max_by_score(
                    best_prefix, (path[0] + transitions[prev_kind, kind], path[1])
                )
        path = best_prefix[0] + score, ((first, stop, kind), best_prefix[1])
        best_by_end[stop, kind] = max_by_score(
            best_by_end.get((stop, kind), path), path
        )
    for path in best_by_end.values():
        best_outside = max_by_score(best_outside, path)
    segments, backpointer = [], best_outside[1]
    while backpointer:
        segment, backpointer = backpointer
        segments.append(segment)
    return segments[::-1]


def fit_span_model(
    examples: Sequence[tuple[str, Sequence[Span]]],
    kinds: Sequence[str],
    epochs: int = 4,
    learning_rate: float = 0.5,
) -> SpanModel:
    """Fit a model to short labelled snippets, maximising conditional likelihood with AdaGrad.

    Labelled spans that are not candidate segments are treated as outside tokens.
    """
    n_kinds = len(kinds)
    model = SpanModel(
        tuple(kinds),
        np.zeros((1 << FEATURE_BITS, n_kinds)),
        np.zeros((n_kinds, n_kinds)),
    )
    batches = [
        _TrainingBatch(examples[offset : offset + BATCH_SIZE], model.kinds)
        for offset in range(0, len(examples), BATCH_SIZE)
    ]
    weight_sum_sq = np.ones_like(model.weights)
    transition_sum_sq = np.ones_like(model.adjacent)
    for batch in batches * epochs:
        weight_grad, transition_grad = batch.gradients(model)
        weight_sum_sq[batch.used] += weight_grad**2
        transition_sum_sq += transition_grad**2
        scaled_grad = weight_grad / np.sqrt(weight_sum_sq[batch.used])
        model.weights[batch.used] += learning_rate * scaled_grad
        model.adjacent[:] += (
            learning_rate * transition_grad / np.sqrt(transition_sum_sq)
        )
    return model


class _TrainingBatch:
    """A mini-batch of examples, with candidate segments indexed by snippet, position and length."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], kinds: tuple[str, ...]
    ):
        tokens = TokenSequence([text for text, _ in examples])
        first, stop, features = tokens.segments(0, len(tokens))
        self.used, self.features = np.unique(features, return_inverse=True)
        snippet_ids, starts, ends = (
            tokens.trait[name] for name in TOKEN_ATTRIBUTES[:3]
        )
        token_counts = np.bincount(
            snippet_ids[snippet_ids >= 0], minlength=len(examples)
        )
        self.snippet = snippet_ids[first]
        self.length = stop - first
        self.first = first - lengths_to_offsets(token_counts + 2)[self.snippet] - 2
        self.shape = len(examples), token_counts.max() + MAX_SEGMENT_TOKENS + 1

        labels = {
            (i, start, end): label
            for i, (_, spans) in enumerate(examples)
            for start, end, label in spans
        }
        self.truth = np.zeros((len(first), len(kinds)))
        self.true_pairs = np.zeros((len(kinds), len(kinds)))
        kind_by_stop = {}
        span_keys = zip(
            self.snippet.tolist(), starts[first].tolist(), ends[stop - 1].tolist()
        )
        for row, span_key in enumerate(span_keys):
            if span_key in labels:
                kind_by_stop[stop[row]] = kind = kinds.index(labels[span_key])
                self.truth[row, kind] = 1
                if first[row] in kind_by_stop:
                    self.true_pairs[kind_by_stop[first[row]], kind] += 1

    def gradients(self, model: SpanModel) -> tuple[np.ndarray, np.ndarray]:
        """Return observed minus expected counts for the active features and the transitions.

        Runs forward-backward in log space, with one sum per token boundary and label. The last
        label is the outside label.
        """
        logsumexp = np.logaddexp.reduce
        n_kinds = len(model.kinds)
        transitions = np.pad(model.adjacent, (0, 1))
        n_steps = self.shape[1] - MAX_SEGMENT_TOKENS - 1
        segment_scores = model.weights[self.used][self.features].sum(axis=1)
        scores = np.full((*self.shape, MAX_SEGMENT_TOKENS, n_kinds + 1), -np.inf)
        scores[:, :, 0, -1] = 0
        scores[self.snippet, self.first, self.length - 1, :-1] = segment_scores
        alpha_end, alpha_start, beta_end, beta_start = np.full(
            (4, *self.shape, n_kinds + 1), -np.inf
        )
        alpha_end[:, 0, -1] = beta_end[:, n_steps] = 0
        for t in range(n_steps):
            alpha_start[:, t] = logsumexp(
                alpha_end[:, t, :, None] + transitions, axis=1
            )
            alpha_window = alpha_end[:, t + 1 : t + 1 + MAX_SEGMENT_TOKENS]
            np.logaddexp(
                alpha_window, alpha_start[:, t, None] + scores[:, t], out=alpha_window
            )
        for t in reversed(range(n_steps)):
            beta_start[:, t] = logsumexp(
                scores[:, t] + beta_end[:, t + 1 : t + 1 + MAX_SEGMENT_TOKENS], axis=1
            )
            beta_end[:, t] = logsumexp(transitions + beta_start[:, t, None], axis=2)
        log_z = beta_end[:, 0, -1]

        context_scores = (
            alpha_start[self.snippet, self.first]
            + beta_end[self.snippet, self.first + self.length]
        )
        residuals = self.truth - np.exp(
            context_scores[:, :-1] + segment_scores - log_z[self.snippet, None]
        )
        feature_residuals = np.repeat(residuals, self.features.shape[1], axis=0).T
        weight_grads = [
            np.bincount(self.features.ravel(), residual, len(self.used))
            for residual in feature_residuals
        ]
        transition_log_probs = (
            alpha_end[..., None]
            + transitions
            + beta_start[:, :, None]
            - log_z[:, None, None, None]
        )
        expected_transitions = np.exp(transition_log_probs).sum(axis=(0, 1))[:-1, :-1]
        return np.column_stack(weight_grads), self.true_pairs - expected_transitions
