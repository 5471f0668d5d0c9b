"""A small causal self-attention language model over subword ids, in numpy.

One attention layer reads a window of ids and predicts the next one.  Ids are
predicted in two steps, to keep the output small: first a group, then the id
within it.  The most frequent ids are groups of their own; the rest are dealt to
a few groups by frequency, in which each id has its share of all counted ids.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WINDOW = 32
CONTEXT = 4  # ids at the start of a later window that only give context
_SINGLE, _SHARED = 48, 16
_ROWS = 2048  # embedding rows; rarer ids share the last half
_WIDTH = 24
_BUILT = 1024  # windows laid out at a time, whatever the length of a text


def _exponentials(logs: np.ndarray, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of ``logs``, 0 where not ``allowed``, and their sums over the last axis.

    Only their ratios matter.  If some sum is too large or too small to be exact, each row of
    ``logs`` is lowered by its maximum, in place.
    """
    ones = np.ones(logs.shape[-1], dtype=np.float32)
    with np.errstate(over="ignore", invalid="ignore"):
        found = np.exp(logs)
        if allowed is not None:
            found *= allowed
        total = found @ ones
    if not (total.min(initial=1) > 1e-25 and total.max(initial=1) < 1e30):
        if allowed is not None:
            logs[:, allowed == 0] = -np.inf
        logs -= logs.max(axis=-1, keepdims=True)
        found = np.exp(logs)
        total = found @ ones
    return found, total


class AttentionModel:
    """``counts``: how often each id occurs in the training documents; ids never seen have a count of 0."""

    def __init__(self, counts: np.ndarray, seed: int = 0):
        ids = len(counts)
        rank = np.empty(ids, dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(ids)
        self.group = np.where(rank < _SINGLE, rank, _SINGLE + rank % _SHARED)
        smoothed = counts + 0.5
        self.within = np.log(smoothed / np.bincount(self.group, weights=smoothed)[self.group])
        self.row = np.where(rank < _ROWS // 2, rank, _ROWS // 2 + rank % (_ROWS // 2 - 1)).astype(np.int64)
        self.start_row = _ROWS - 1
        rng = np.random.default_rng(seed)
        groups = _SINGLE + _SHARED

        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0] if len(shape) > 1 else 1)).astype(np.float32)

        share = np.log(np.bincount(self.group, weights=smoothed, minlength=groups) + 1e-9)
        self.weights = {
            "embed": random(_ROWS, _WIDTH) * np.float32(np.sqrt(_ROWS) * 0.3),
            "place": random(WINDOW, _WIDTH) * np.float32(0.3),
            "qkv": random(_WIDTH, 3 * _WIDTH),
            # What the id read last says of the next group, and below it what the ids attended to say.
            "out": np.concatenate([random(_WIDTH, groups), random(_WIDTH, groups)]) * np.float32(0.1),
            "bias": (share - share.max()).astype(np.float32),
        }
        self.seen = np.tri(WINDOW, dtype=np.float32)

    def _forward(self, rows: np.ndarray) -> tuple:
        """What is computed for windows of embedding rows, last the unscaled chances of the next group after each place, their logs and their sums."""
        w = self.weights
        # Each place's embedding, and after it what the place attends to.
        x = np.empty((*rows.shape, 2 * _WIDTH), dtype=np.float32)
        np.add(w["embed"].take(rows, axis=0), w["place"], out=x[..., :_WIDTH])
        qkv = x[..., :_WIDTH].reshape(-1, _WIDTH) @ w["qkv"]
        qkv[:, :_WIDTH] *= np.float32(_WIDTH**-0.5)
        q, k, v = np.split(qkv.reshape(*rows.shape, -1), 3, axis=-1)
        a, total = _exponentials(q @ k.transpose(0, 2, 1), self.seen)
        a /= total[..., None]
        x[..., _WIDTH:] = a @ v
        logs = x.reshape(-1, 2 * _WIDTH) @ w["out"]
        logs += w["bias"]
        return x, q, k, v, a, *_exponentials(logs), logs

    def _gradients(self, rows: np.ndarray, groups: np.ndarray, used: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over the used places of windows; those of ``embed`` are for each place, not for each row."""
        w = self.weights
        x, q, k, v, a, dy, total, _ = self._forward(rows)
        share = used.ravel() / np.float32(used.sum())
        dy *= (share / total)[:, None]
        dy[np.arange(len(dy)), groups.ravel()] -= share
        dx = (dy @ w["out"].T).reshape(x.shape)
        dseen = dx[..., _WIDTH:]
        ds = dseen @ v.transpose(0, 2, 1)
        ds -= np.einsum("ijk,ijk->ij", dseen, x[..., _WIDTH:])[..., None]
        ds *= a
        dqkv = np.concatenate([ds @ k * np.float32(_WIDTH**-0.5), ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dseen], axis=-1)
        dqkv = dqkv.reshape(-1, 3 * _WIDTH)
        dx = dx[..., :_WIDTH] + (dqkv @ w["qkv"].T).reshape(*rows.shape, _WIDTH)
        return {
            "embed": dx.reshape(-1, _WIDTH),
            "place": dx.sum(axis=0),
            "qkv": x[..., :_WIDTH].reshape(-1, _WIDTH).T @ dqkv,
            "out": x.reshape(-1, 2 * _WIDTH).T @ dy,
            "bias": np.ones(len(dy), dtype=np.float32) @ dy,
        }

    def windows(self, texts: Sequence[np.ndarray], batch: int, order: np.random.Generator | None = None) -> Iterator[tuple]:
        """Overlapping windows of texts, ``batch`` at a time: embedding rows read, ids to predict, which of those count, and whose they are.

        Each id counts in one window.  Every window but a text's first starts with ids that only give context.
        Windows come in the order of the texts, or shuffled by ``order``.
        """
        starts = [np.arange(0, max(len(t) - CONTEXT, 1), WINDOW - CONTEXT) for t in texts]
        owners = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        firsts = np.concatenate(starts)
        if order is not None:
            shuffled = order.permutation(len(firsts))
            owners, firsts = owners[shuffled], firsts[shuffled]
        lengths = np.array([len(t) for t in texts], dtype=np.int64)
        offsets = np.cumsum(lengths) - lengths
        stream = np.concatenate(texts)
        for built in range(0, len(firsts), _BUILT):
            owner, first = owners[built : built + _BUILT], firsts[built : built + _BUILT, None]
            place = first + np.arange(WINDOW)
            used = (place < lengths[owner][:, None]) & ((first == 0) | (np.arange(WINDOW) >= CONTEXT))
            at = np.minimum(offsets[owner][:, None] + place, len(stream) - 1)
            ids = stream[at]
            rows = np.where(place == 0, self.start_row, self.row[stream[at - 1]])
            for k in range(0, len(owner), batch):
                part = slice(k, k + batch)
                yield rows[part], ids[part], used[part], owner[part]

    def score(self, texts: Sequence[np.ndarray], batch: int = 32) -> np.ndarray:
        """The natural log-probability of each text (an array of ids, not empty)."""
        total = np.zeros(len(texts))
        for rows, ids, used, owner in self.windows(texts, batch):
            *_, sums, logs = self._forward(rows)
            found = logs[np.arange(len(logs)), self.group[ids].ravel()] - np.log(sums)
            found = (found.reshape(ids.shape) + self.within[ids]) * used
            total += np.bincount(owner, weights=found.sum(axis=1), minlength=len(texts))
        return total


class Trainer:
    """Adam steps on a model's weights over texts that come in portions; every window of every text is used once."""

    def __init__(self, model: AttentionModel, rate: float = 0.01, batch: int = 32):
        self.model, self.rate, self.batch, self.steps = model, rate, batch, 0
        self._order = np.random.default_rng(1)
        # All weights lie in one array, of which the model's are views; the embedding comes first.
        self._weights = np.concatenate([weight.ravel() for weight in model.weights.values()])
        parts = np.split(self._weights, np.cumsum([weight.size for weight in model.weights.values()])[:-1])
        model.weights = {name: part.reshape(weight.shape) for (name, weight), part in zip(model.weights.items(), parts, strict=True)}
        self._slope, self._mean, self._square, self._change = (np.zeros_like(self._weights) for _ in range(4))

    def _gather(self, rows: np.ndarray, slopes: dict[str, np.ndarray]) -> None:
        """Lays out the slopes of all weights like the weights; a row's slope is the sum over the places that read it."""
        order = np.argsort(rows, axis=None, kind="stable")
        ordered = rows.ravel()[order]
        firsts = np.flatnonzero(np.diff(ordered, prepend=-1))
        embed = self._slope[: _ROWS * _WIDTH].reshape(_ROWS, _WIDTH)
        embed.fill(0)
        embed[ordered[firsts]] = np.add.reduceat(slopes.pop("embed").take(order, axis=0), firsts, axis=0)
        np.concatenate([slope.ravel() for slope in slopes.values()], out=self._slope[embed.size :])

    def read(self, texts: Sequence[np.ndarray]) -> None:
        """Learns from texts (arrays of ids, none empty); the pace rises over 20 steps, then falls with their root."""
        slope, mean, square, change = self._slope, self._mean, self._square, self._change
        for rows, ids, used, _ in self.model.windows(texts, self.batch, self._order):
            self.steps += 1
            step = self.steps
            pace = self.rate * min(step / 20, (1 + step / 200) ** -0.5)
            self._gather(rows, self.model._gradients(rows, self.model.group[ids], used))
            mean *= np.float32(0.9)
            mean += np.multiply(slope, np.float32(0.1), out=change)
            square *= np.float32(0.99)
            slope *= change
            slope *= np.float32(0.1)
            square += slope
            np.multiply(square, np.float32(1 / (1 - 0.99**step)), out=change)
            np.sqrt(change, out=change)
            change += np.float32(1e-8)
            np.divide(mean, change, out=change)
            change *= np.float32(pace / (1 - 0.9**step))
            self._weights -= change
