"""A small causal self-attention model over symbols, with its gradients, in numpy.

One layer: embeddings, masked attention with two heads and a learned weight for each
distance, a hidden layer, and a softmax over the next symbol. Symbols form groups of
equal size: the model predicts the group first, then the symbol within its group, so
that a prediction weighs 64 alternatives instead of 1024.

A text is read in overlapping windows. Each predicts ``STEP`` symbols, and the first of
them still sees the ``BEFORE`` symbols before it, so every symbol is predicted once.
Matrices are multiplied window by window or group by group: for such small ones the
linear algebra library starts no threads of its own, which a Spark task has no cores for.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

STEP, BEFORE = 32, 16
WIDTH, HEADS, HIDDEN = 32, 2, 32
GROUPS = MEMBERS = 32
SYMBOLS = GROUPS * MEMBERS
SPAN = STEP + BEFORE
_HEAD = WIDTH // HEADS
#: Distance from each predicting place back to each place of its window; later places are hidden from it.
_BACK = (np.arange(STEP)[:, None] + BEFORE) - np.arange(SPAN)[None, :]
_DISTANCE = np.maximum(_BACK, 0)
_VISIBLE = (_BACK >= 0).astype(np.float32)
_LARGEST = 4.0  # of a part of a query or key; with this and _HIGHEST no exponential overflows
_HIGHEST = 60.0
#: Sums the weights of groups and of members.
_HALVES = np.repeat(np.eye(2, dtype=np.float32), [GROUPS, MEMBERS], axis=0)

Weights = dict[str, np.ndarray]


def new_weights(shares: np.ndarray) -> Weights:
    """Untrained weights that predict each symbol by its share of the corpus."""
    draw = np.random.default_rng(11)
    normal = lambda *shape, size: (draw.standard_normal(shape) * size).astype(np.float32)
    shares = np.maximum(shares, 1e-9).reshape(GROUPS, MEMBERS)
    near = np.zeros((HEADS, SPAN), np.float32)
    near[0] -= 0.5 * np.arange(SPAN)  # one head starts with the nearest symbols
    return {
        "embed": normal(SYMBOLS, WIDTH, size=0.3),
        "query": normal(WIDTH, WIDTH, size=WIDTH**-0.5),
        "key": normal(WIDTH, WIDTH, size=WIDTH**-0.5),
        "value": normal(WIDTH, WIDTH, size=WIDTH**-0.5),
        "near": near,
        "join": normal(WIDTH, WIDTH, size=0.5 * WIDTH**-0.5),
        "up": normal(WIDTH, HIDDEN, size=WIDTH**-0.5),
        "down": normal(HIDDEN, WIDTH, size=0.5 * HIDDEN**-0.5),
        "group": normal(WIDTH, GROUPS, size=0.05),
        "group_bias": np.log(shares.sum(1)).astype(np.float32),
        "member": normal(GROUPS, WIDTH, MEMBERS, size=0.05),
        "member_bias": np.log(shares / shares.sum(1, keepdims=True)).astype(np.float32),
    }


def windows(symbols: np.ndarray, borders: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """What each window reads and where its predictions lie in ``symbols``.

    ``borders`` are the n + 1 borders of the texts. A text's first symbol is
    predicted from ``start`` alone. Places outside a text are -1 in both.
    """
    sizes = np.diff(borders)
    counts = -(-sizes // STEP)
    text = np.repeat(np.arange(len(sizes)), counts)
    first = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STEP
    places = first[:, None] + np.arange(STEP)
    targets = np.where(places < sizes[text][:, None], places + borders[text][:, None], -1)
    seen = first[:, None] + np.arange(-BEFORE, STEP) - 1  # the symbol before each predicted one
    at = np.clip(seen + borders[text][:, None], 0, max(len(symbols) - 1, 0))
    reads = np.where(seen >= 0, symbols[at] if len(symbols) else 0, start)
    return np.where((seen < -1) | (seen >= sizes[text][:, None]), -1, reads), targets


def _split(x: np.ndarray) -> np.ndarray:
    return x.reshape(len(x), -1, HEADS, _HEAD).transpose(0, 2, 1, 3)


def _merge(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(0, 2, 1, 3)).reshape(len(x), -1, WIDTH)


def _flat(x: np.ndarray) -> np.ndarray:
    return x.reshape(-1, x.shape[-1])


def _outer(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The sum of x.T @ y over all windows."""
    return (x.transpose(0, 2, 1) @ y).sum(0)


def _attend(w: Weights, reads: np.ndarray):
    """All steps from the symbols of the windows to the state of each predicting place."""
    x = w["embed"][reads]
    here = x[:, BEFORE:]
    raw_q, raw_k = here @ w["query"], x @ w["key"]
    q, k = (_split(np.clip(m, -_LARGEST, _LARGEST)) for m in (raw_q, raw_k))
    known = (reads >= 0).astype(x.dtype)[:, None, :, None]
    v = np.concatenate([_split(x @ w["value"]) * known, np.broadcast_to(known, (len(x), HEADS, SPAN, 1))], -1)
    a = (q * np.float32(_HEAD**-0.5)) @ k.transpose(0, 1, 3, 2)
    np.exp(a, out=a)
    a *= np.exp(w["near"])[:, _DISTANCE] * _VISIBLE
    summed = a @ v  # the last part sums the attention itself
    total = summed[..., -1:] + np.float32(1e-9)
    mixed = _merge(summed[..., :-1] / total)
    h = here + mixed @ w["join"]
    up = np.maximum(h @ w["up"], 0)
    g = _flat(h + up @ w["down"])
    return g, (x, here, raw_q, raw_k, q, k, v, a, total, mixed, h, up)


def _predict(w: Weights, g: np.ndarray, groups: np.ndarray):
    """Weights of all groups and then of the members of each row's own group, and the two sums of each row.

    Rows are sorted by group. The last two results are the borders of the groups among
    the rows and the matrix of each group.
    """
    cuts = np.searchsorted(groups, np.arange(GROUPS + 1))
    parts = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
    both = np.concatenate([np.broadcast_to(w["group"], (GROUPS, WIDTH, GROUPS)), w["member"]], 2)
    scores, sums = np.empty((len(g), GROUPS + MEMBERS), g.dtype), np.empty((len(g), 2), g.dtype)
    for rows, matrix in zip(parts, both):
        np.matmul(g[rows], matrix, out=scores[rows])
    scores += np.concatenate([np.broadcast_to(w["group_bias"], (GROUPS, GROUPS)), w["member_bias"]], 1)[groups]
    np.exp(np.minimum(scores, _HIGHEST, out=scores), out=scores)
    for rows in parts:
        np.matmul(scores[rows], _HALVES.astype(g.dtype, copy=False), out=sums[rows])
    return scores, sums, parts, both


def _by_group(wanted: np.ndarray) -> np.ndarray:
    """The places that predict something, sorted by the group of what they predict."""
    used = np.flatnonzero(wanted >= 0)
    return used[np.argsort((wanted[used] // MEMBERS).astype(np.uint8), kind="stable")]


class Scorer:
    """Scores symbols with fixed weights.

    A query, key or value then depends on its symbol alone, so each is worked out once for
    each symbol and looked up. The last row of each table stands for places outside a text.
    """

    def __init__(self, w: Weights):
        self.w = w
        heads = lambda m: np.append(m, np.zeros((1, WIDTH), m.dtype), 0).reshape(-1, HEADS, _HEAD).transpose(1, 0, 2)
        part = lambda name: np.clip(w["embed"] @ w[name], -_LARGEST, _LARGEST)
        inside = (np.arange(SYMBOLS + 1) < SYMBOLS).astype(np.float32)
        self.query = np.ascontiguousarray(heads(part("query")) * np.float32(_HEAD**-0.5))
        self.key = np.ascontiguousarray(heads(part("key")))
        self.value = np.concatenate(
            [heads(w["embed"] @ w["value"]), np.broadcast_to(inside[None, :, None], (HEADS, SYMBOLS + 1, 1))], -1
        )
        self.near = np.exp(w["near"])[:, _DISTANCE] * _VISIBLE

    def states(self, reads: np.ndarray) -> np.ndarray:
        """The state of each predicting place, as in training."""
        here, mixed = reads[:, BEFORE:], []
        for query, key, value, near in zip(self.query, self.key, self.value, self.near):
            a = query[here] @ key[reads].transpose(0, 2, 1)
            np.exp(a, out=a)
            a *= near
            summed = a @ value[reads]
            mixed.append(summed[..., :-1] / (summed[..., -1:] + np.float32(1e-9)))
        h = self.w["embed"][here.ravel()] + _flat(np.concatenate(mixed, -1)) @ self.w["join"]
        return h + np.maximum(h @ self.w["up"], 0) @ self.w["down"]

    def log_shares(self, symbols: np.ndarray, borders: np.ndarray, start: int, batch: int = 40) -> np.ndarray:
        """The natural log probability of each symbol, given those before it in its text."""
        out = np.zeros(len(symbols), np.float32)
        reads, targets = windows(symbols, borders, start)
        for i in range(0, len(reads), batch):
            t = targets[i : i + batch].ravel()
            wanted = np.where(t >= 0, symbols[t], -1)
            rows = _by_group(wanted)
            group, member = np.divmod(wanted[rows], MEMBERS)
            likes, sums, _, _ = _predict(self.w, self.states(reads[i : i + batch])[rows], group)
            each = np.arange(len(rows))
            shares = np.stack([likes[each, group], likes[each, GROUPS + member]], 1) / sums
            out[t[rows]] = np.log(np.maximum(shares, 1e-30)).sum(1)
        return out


def gradients(w: Weights, reads: np.ndarray, wanted: np.ndarray) -> tuple[float, Weights]:
    """Mean loss over the predicted symbols ``wanted`` (-1: none), and its gradients."""
    g, (x, here, raw_q, raw_k, q, k, v, a, total, mixed, h, up) = _attend(w, reads)
    wanted = wanted.ravel()
    rows = _by_group(wanted)
    group, member = np.divmod(wanted[rows], MEMBERS)
    likes, sums, parts, both = _predict(w, g[rows], group)
    each, n = np.arange(len(rows)), max(len(rows), 1)
    slopes = likes / np.repeat(sums, [GROUPS, MEMBERS], axis=1)
    loss = -float(np.log(np.maximum(slopes[each, group] * slopes[each, GROUPS + member], 1e-30)).sum()) / n
    slopes[each, group] -= 1
    slopes[each, GROUPS + member] -= 1
    slopes /= n
    drows, dboth, dbias = np.empty_like(g[rows]), np.empty_like(both), np.empty((GROUPS, GROUPS + MEMBERS), g.dtype)
    for i, own in enumerate(parts):
        dboth[i] = g[rows[own]].T @ slopes[own]
        dbias[i] = slopes[own].sum(0)
        drows[own] = slopes[own] @ both[i].T
    d = {"group": dboth[:, :, :GROUPS].sum(0), "group_bias": dbias[:, :GROUPS].sum(0)}
    d["member"], d["member_bias"] = dboth[:, :, GROUPS:], dbias[:, GROUPS:]
    dg = np.zeros_like(g)
    dg[rows] = drows
    dg = dg.reshape(h.shape)
    d["down"] = _outer(up, dg)
    dup = (dg @ w["down"].T) * (up > 0)
    d["up"] = _outer(h, dup)
    dh = dg + dup @ w["up"].T
    d["join"] = _outer(mixed, dh)
    dmixed = _split(dh @ w["join"].T)
    a = a * (v[..., -1][:, :, None, :] / total)
    dv = _merge(a.transpose(0, 1, 3, 2) @ dmixed)
    da = dmixed @ v[..., :-1].transpose(0, 1, 3, 2)
    da = a * (da - (da * a).sum(-1, keepdims=True))
    d["near"] = np.stack([np.bincount(_DISTANCE.ravel(), m.ravel(), SPAN) for m in da.sum(0)])
    da *= np.float32(_HEAD**-0.5)
    dq = _merge(da @ k) * (np.abs(raw_q) < _LARGEST)
    dk = _merge(da.transpose(0, 1, 3, 2) @ q) * (np.abs(raw_k) < _LARGEST)
    d["query"], d["key"], d["value"] = _outer(here, dq), _outer(x, dk), _outer(x, dv)
    dx = dk @ w["key"].T + dv @ w["value"].T
    dx[:, BEFORE:] += dh + dq @ w["query"].T
    d["embed"] = np.zeros_like(w["embed"])
    np.add.at(d["embed"], reads[reads >= 0], dx[reads >= 0])
    return loss, d


def train(w: Weights, batches: Iterable[tuple[np.ndarray, np.ndarray]], rate: float) -> Weights:
    """Weights after one Adam step for each batch of (reads, wanted)."""
    w = {name: value.copy() for name, value in w.items()}
    first, second = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    for step, (reads, wanted) in enumerate(batches, 1):
        _, slopes = gradients(w, reads, wanted)
        for name, slope in slopes.items():
            first[name] += 0.1 * (slope - first[name])
            second[name] += 0.01 * (slope * slope - second[name])
            lead = first[name] / (1 - 0.9**step)
            w[name] -= (rate * lead / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(w[name].dtype)
    return w
