"""Linear-chain conditional random fields over the tokens of many texts at once.

A token's features are numbers chosen by a describing function; each has weights
as a feature of the token itself, of its successor and of its predecessor.
Texts may add features of their own.  All texts of a batch advance together, one
position at a time, longest first.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice

import numpy as np

BUCKETS = 1 << 15
# Distinct tokens whose scores a worker keeps; tokens that one pass scores together.
CACHED_TOKENS = 100_000
PASS_TOKENS = 150_000


class _Numbers(dict):
    """Token -> its number, in the order in which tokens are first asked for."""

    def __missing__(self, token: object) -> int:
        self[token] = number = len(self)
        return number


class _Steps:
    """Positions of several sequences, reordered so that those at step t are adjacent."""

    def __init__(self, lengths: np.ndarray):
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty(len(lengths), dtype=np.int64)
        rank[order] = np.arange(len(lengths))
        steps = int(lengths.max(initial=0))
        self.active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(steps), side="right")
        self.offsets = np.concatenate([[0], np.cumsum(self.active)])
        which = np.repeat(np.arange(len(lengths)), lengths)
        self.place = self.offsets[np.arange(len(which)) - starts[which]] + rank[which]
        self.slices = [slice(a, b) for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())]


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities per token, and expected transition counts, by forward-backward."""
    steps = _Steps(lengths)
    local = np.empty(scores.shape)
    local[steps.place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions)
    forward, scale = np.empty_like(local), np.empty(len(local))
    before = None
    for at in steps.slices:
        n = at.stop - at.start
        now = local[at] if before is None else (before[:n] @ moves) * local[at]
        scale[at] = total = now.sum(axis=1)
        forward[at] = before = now / total[:, None]
    backward, pairs = np.ones_like(local), np.zeros_like(moves)
    for earlier, at in zip(steps.slices[-2::-1], steps.slices[:0:-1]):
        n = at.stop - at.start
        ahead = backward[at] * local[at] / scale[at][:, None]
        head = slice(earlier.start, earlier.start + n)
        backward[head] = ahead @ moves.T
        pairs += forward[head].T @ ahead
    return (forward * backward)[steps.place], pairs * moves


def may_leave_outside(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """For each sequence, whether its most probable path can hold a state other than 0.

    It can't where every token loses by another state, even with the best transitions
    into and out of it.  Sequences aren't empty.
    """
    extra = transitions - transitions[0, 0]
    best_moves = max(0.0, extra[:, 1:].max()) + max(0.0, extra[1:, 0].max())
    gains = scores[:, 1:].max(axis=1) - scores[:, 0] + best_moves
    # Far more than sums of scores are rounded by, so close calls are left to the search.
    return np.maximum.reduceat(gains, np.cumsum(lengths) - lengths) > -1e-6


def best_path(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Most probable state of each token's sequence (Viterbi); ties take the lower state."""
    steps = _Steps(lengths)
    local = np.empty(scores.shape)
    local[steps.place] = scores
    came = np.zeros(scores.shape, dtype=np.int8)
    value = np.empty_like(local)
    before = None
    for at in steps.slices:
        if before is None:
            value[at] = local[at]
        else:
            options = before[:at.stop - at.start, :, None] + transitions
            came[at] = options.argmax(axis=1)
            value[at] = options.max(axis=1) + local[at]
        before = value[at]
    state = value.argmax(axis=1)
    for earlier, at in zip(steps.slices[-2::-1], steps.slices[:0:-1]):
        n = at.stop - at.start
        state[earlier.start:earlier.start + n] = came[at][np.arange(n), state[at]]
    return state[steps.place]


class ChainTagger:
    """A conditional random field with ``states`` tags; state 0 is "outside".

    ``describe(token)`` returns the same number of feature ids (below ``BUCKETS``)
    for every token.  ``text_features`` is how many features a text adds.
    """

    def __init__(self, states: int, describe: Callable[[object], Sequence[int]], text_features: int = 0):
        self.describe = describe
        self.weights = np.zeros((3, BUCKETS, states))
        self.text_weights = np.zeros((text_features, states))
        self.transitions = np.zeros((states, states))
        self._forget()

    def _forget(self) -> None:
        self.rows = _Numbers()
        self.scored = np.zeros((0, 3, self.transitions.shape[0]), dtype=np.float32)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "rows": _Numbers(), "scored": self.scored[:0]}

    def _scores(self, tables: np.ndarray, ids: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Score of each state per token, from per-token tables ``(token, offset, state)``."""
        ends = np.cumsum(lengths)
        first, last = np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=bool)
        first[ends - lengths], last[ends - 1] = True, True
        scores = tables[ids, 1].astype(np.float64)
        scores[1:] += np.where(first[1:, None], 0, tables[ids[:-1], 0])
        scores[:-1] += np.where(last[:-1, None], 0, tables[ids[1:], 2])
        return scores + np.repeat(texts @ self.text_weights, lengths, axis=0)

    def fit(self, sequences: Sequence[Sequence], tags: Sequence[Sequence[int]], texts: np.ndarray | None = None,
            epochs: int = 12, batch: int = 64, rate: float = 0.3, ridge: float = 1e-4) -> ChainTagger:
        """Maximise the penalised conditional likelihood of ``tags`` by adaptive gradient steps."""
        keep = [i for i, s in enumerate(sequences) if len(s)]
        texts = np.zeros((len(sequences), 0)) if texts is None else np.asarray(texts, dtype=float)
        rows: dict = {}
        ids = [np.array([rows.setdefault(t, len(rows)) for t in sequences[i]]) for i in keep]
        golds, texts = [np.asarray(tags[i]) for i in keep], texts[keep]
        if not keep:
            return self
        features = np.array([self.describe(t) for t in rows])
        states = self.transitions.shape[0]
        sums = [np.full_like(w, 1e-6) for w in (self.weights, self.transitions, self.text_weights)]
        shuffle = np.random.default_rng(7)
        for _ in range(epochs):
            order = shuffle.permutation(len(ids))
            for start in range(0, len(order), batch):
                part = order[start:start + batch]
                flat, gold = np.concatenate([ids[i] for i in part]), np.concatenate([golds[i] for i in part])
                lengths = np.array([len(ids[i]) for i in part])
                seen, flat = np.unique(flat, return_inverse=True)
                tables = self.weights[:, features[seen]].sum(axis=2).transpose(1, 0, 2)
                expected, pairs = marginals(self._scores(tables, flat, lengths, texts[part]), lengths, self.transitions)
                wrong = expected
                wrong[np.arange(len(gold)), gold] -= 1
                inside = np.ones(len(gold), dtype=bool)
                inside[np.cumsum(lengths) - 1] = False
                at = np.flatnonzero(inside)
                np.subtract.at(pairs, (gold[at], gold[at + 1]), 1)
                steps = np.zeros_like(self.weights)
                for offset, (tokens, errors) in enumerate(((flat[at], wrong[at + 1]), (flat, wrong), (flat[at + 1], wrong[at]))):
                    per_token = np.stack([np.bincount(tokens, errors[:, s], len(seen)) for s in range(states)], axis=1)
                    np.add.at(steps[offset], features[seen].T, per_token)
                ends = np.cumsum(lengths)
                per_text = np.add.reduceat(wrong, ends - lengths, axis=0)
                for weights, gradient, total in zip((self.weights, self.transitions, self.text_weights),
                                                    (steps, pairs, texts[part].T @ per_text), sums):
                    gradient = gradient / len(part) + ridge * weights
                    total += gradient ** 2
                    weights -= rate * gradient / np.sqrt(total)
        return self

    def _score_new_tokens(self) -> None:
        """Add the scores of tokens that were numbered since the last call."""
        if new := list(islice(self.rows, len(self.scored), None)):
            features = np.array([self.describe(t) for t in new])
            added = self.weights[:, features].sum(axis=2).transpose(1, 0, 2).astype(np.float32)
            self.scored = np.concatenate([self.scored, added])

    def passes(self, sequences: Iterable[Sequence], texts: Iterable[Sequence[float]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``(scores, lengths)`` for groups of whole sequences with a bounded number of tokens each.

        Every sequence gets its place, empty ones too; a sequence longer than the
        bound is a group of its own.
        """
        ids = array("i")
        lengths: list[int] = []
        features: list[Sequence[float]] = []

        def flush() -> tuple[np.ndarray, np.ndarray]:
            sizes, full = np.array(lengths), np.array(lengths) > 0
            if not ids:
                return np.zeros((0, self.transitions.shape[0])), sizes
            self._score_new_tokens()
            extra = np.array(features, dtype=float).reshape(len(lengths), -1)[full]
            scores = self._scores(self.scored, np.array(ids), sizes[full], extra)
            if len(self.rows) > CACHED_TOKENS:
                self._forget()
            return scores, sizes

        for sequence, own in zip(sequences, texts):
            if ids and len(ids) + len(sequence) > PASS_TOKENS:
                yield flush()
                ids, lengths, features = array("i"), [], []
            ids.extend(map(self.rows.__getitem__, sequence))
            lengths.append(len(sequence))
            features.append(own)
        if lengths:
            yield flush()
