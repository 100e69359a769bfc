"""A small causal self-attention model in numpy: one head, one hidden layer.

It reads tokens as fixed feature vectors and predicts the class of the next
token from up to ``WINDOW`` earlier ones.  When texts are scored, windows
overlap by half; a token is scored in the window that shows most of its past,
so each token is scored once.  Classes come in groups of ``MEMBERS``: the model
predicts the group and then the member, so that a score needs two short sums
instead of one over all classes.
"""

from __future__ import annotations

import numpy as np

WINDOW = 16
WIDTH = 16
HIDDEN = 32
MEMBERS = 32
_MASK = np.where(np.tri(WINDOW, dtype=bool), 0, -1e9).astype(np.float32)


def shapes(classes: int) -> dict[str, tuple[int, ...]]:
    return {"place": (WINDOW, WIDTH), "qkv": (WIDTH, 3 * WIDTH), "mix": (WIDTH, WIDTH),
            "up": (WIDTH, HIDDEN), "up_bias": (HIDDEN,), "group": (HIDDEN + 1, classes // MEMBERS),
            "member": (classes // MEMBERS, HIDDEN + 1, MEMBERS)}


def unpack(flat: np.ndarray, classes: int) -> dict[str, np.ndarray]:
    """Views of the flat parameter vector by name."""
    out, at = {}, 0
    for name, shape in shapes(classes).items():
        size = int(np.prod(shape))
        out[name] = flat[at:at + size].reshape(shape)
        at += size
    return out


def initial(classes: int, frequency: np.ndarray) -> np.ndarray:
    """Seeded start values; the output begins at the classes' overall frequency.

    The last row of an output's weights belongs to a constant 1.
    """
    size = sum(int(np.prod(s)) for s in shapes(classes).values())
    flat = np.random.default_rng(3).standard_normal(size).astype(np.float32) * np.float32(0.2)
    parts = unpack(flat, classes)
    parts["up_bias"][:] = 0
    parts["member"][:, -1] = np.log(frequency + 1e-9).reshape(-1, MEMBERS)
    parts["group"][-1] = np.log(frequency.reshape(-1, MEMBERS).sum(axis=1) + 1e-9)
    return flat


def _softmax(z: np.ndarray) -> np.ndarray:
    """In place; logits are small, so clipping keeps exp in range."""
    np.exp(np.clip(z, -60, 60, out=z), out=z)
    z /= (z @ np.ones(z.shape[-1], z.dtype))[..., None]
    return z


def _chosen(z: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The log probability of one entry per row."""
    np.clip(z, -60, 60, out=z)
    chosen = z[np.arange(len(z)), index]
    return chosen - np.log(np.exp(z, out=z) @ np.ones(z.shape[1], z.dtype))


def _hidden(p: dict, h: np.ndarray) -> np.ndarray:
    """The hidden layer, and a constant 1 as its last column."""
    u = np.empty((len(h), HIDDEN + 1), h.dtype)
    np.matmul(h, p["up"], out=u[:, :-1])
    u[:, :-1] += p["up_bias"]
    u[:, -1] = 1
    return np.maximum(u, 0, out=u)


def _by_group(group: np.ndarray, groups: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order that puts equal groups together, and each group's slice of it."""
    order = np.argsort(group.astype(np.int16), kind="stable")
    cuts = np.append(0, np.cumsum(np.bincount(group, minlength=groups)))
    return order, [(g, slice(cuts[g], cuts[g + 1])) for g in np.flatnonzero(np.diff(cuts))]


def log_likelihoods(flat: np.ndarray, classes: int, features: np.ndarray, inputs: np.ndarray, targets: np.ndarray,
                    lengths: np.ndarray) -> np.ndarray:
    """The natural log probability of each target class; sequences lie end to end.

    What depends on one token or one place alone is computed once, as tables.
    Half windows are scored: a text's first from itself, the others from
    themselves and the half before.
    """
    p, half = unpack(flat, classes), WINDOW // 2
    wq, wk, wv = np.split(p["qkv"], 3, axis=1)
    wq, wv = wq * np.float32(WIDTH**-0.5), wv @ p["mix"]
    (q, qp), (k, kp), (v, vp) = [(features @ w, p["place"] @ w) for w in (wq, wk, wv)]
    halves = -(-lengths // half)
    nth = np.arange(halves.sum()) - np.repeat(np.cumsum(halves) - halves, halves)
    begin = np.repeat(np.cumsum(lengths) - lengths, halves) + nth * half
    room = np.minimum(np.repeat(lengths, halves) - nth * half, half)
    padded = np.append(inputs, np.zeros(WINDOW, inputs.dtype))
    out = np.zeros(len(targets))
    for back, chosen in ((0, np.flatnonzero(nth == 0)), (half, np.flatnonzero(nth > 0))):
        asked, seen = np.arange(back, back + half), np.arange(back + half)
        for at in range(0, len(chosen), 512):
            own = chosen[at:at + 512]
            x = padded[(begin[own] - back)[:, None] + seen]
            a = (q[x[:, back:]] + qp[asked]) @ (k[x] + kp[seen]).transpose(0, 2, 1)
            a += _MASK[back:back + half, :back + half]
            h = features[x[:, back:]] + p["place"][asked] + _softmax(a) @ (v[x] + vp[seen])
            row, place = np.nonzero(np.arange(half) < room[own, None])
            to = begin[own][row] + place
            order, slices = _by_group(targets[to] // MEMBERS, classes // MEMBERS)
            to = to[order]
            group, member = np.divmod(targets[to], MEMBERS)
            u = _hidden(p, h[row[order], place[order]])
            z = np.empty((len(to), MEMBERS), u.dtype)
            for g, same in slices:
                np.matmul(u[same], p["member"][g], out=z[same])
            out[to] = _chosen(u @ p["group"], group) + _chosen(z, member)
    return out


def gradient(flat: np.ndarray, classes: int, e: np.ndarray, y: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Gradient of the mean loss over the places that ``counts`` marks.

    ``e`` holds the features of whole windows, ``y`` the classes that follow.
    """
    p = unpack(flat, classes)
    out = np.zeros_like(flat)
    g = unpack(out, classes)
    flatly = lambda m: m.reshape(-1, m.shape[-1])
    scale = np.float32(WIDTH**-0.5)
    e = e + p["place"]
    q, k, v = np.split((flatly(e) @ p["qkv"]).reshape(*e.shape[:2], -1), 3, axis=2)
    a = q @ k.transpose(0, 2, 1)
    a *= scale
    a += _MASK
    _softmax(a)
    c = a @ v
    h = flatly(e) + flatly(c) @ p["mix"]
    # Only the marked places count; they form one row each from here on, sorted by group.
    rows = np.flatnonzero(counts)
    order, slices = _by_group(y.ravel()[rows] // MEMBERS, classes // MEMBERS)
    rows = rows[order]
    group, member = np.divmod(y.ravel()[rows], MEMBERS)
    each, share = np.arange(len(rows)), np.float32(1 / max(len(rows), 1))
    hr = h[rows]
    u = _hidden(p, hr)
    zg = _softmax(u @ p["group"])
    zm = np.empty((len(rows), MEMBERS), u.dtype)
    for one, same in slices:
        np.matmul(u[same], p["member"][one], out=zm[same])
    _softmax(zm)
    zg[each, group] -= 1
    zm[each, member] -= 1
    zg *= share
    zm *= share
    g["group"][:] = u.T @ zg
    du = zg @ p["group"].T
    for one, same in slices:
        np.matmul(u[same].T, zm[same], out=g["member"][one])
        du[same] += zm[same] @ p["member"][one].T
    du = du[:, :-1] * (u[:, :-1] > 0)
    g["up"][:], g["up_bias"][:] = hr.T @ du, du.sum(axis=0)
    dh = np.zeros_like(h)
    dh[rows] = du @ p["up"].T
    g["mix"][:] = flatly(c).T @ dh
    dc = (dh @ p["mix"].T).reshape(c.shape)
    ds = dc @ v.transpose(0, 2, 1)
    ds -= np.einsum("bij,bij->bi", ds, a)[..., None]
    ds *= a
    ds *= scale
    dqkv = np.concatenate([ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dc], axis=2)
    g["qkv"][:] = flatly(e).T @ flatly(dqkv)
    g["place"][:] = dh.reshape(e.shape).sum(axis=0) + dqkv.sum(axis=0) @ p["qkv"].T
    return out


class Trainer:
    """Adam steps over the windows of one batch of texts after the other."""

    def __init__(self, flat: np.ndarray, classes: int, features: np.ndarray, seed: int, rate: float = 0.02,
                 batch: int = 512):
        self.flat, self.classes, self.features = flat.copy(), classes, features
        self.rate, self.batch, self.steps = rate, batch, 0
        self.order = np.random.default_rng(seed)
        self.mean, self.square = np.zeros_like(flat), np.zeros_like(flat)

    def learn(self, inputs: np.ndarray, targets: np.ndarray, lengths: np.ndarray) -> None:
        """One pass over all sequences, cut into windows end to end and taken in seeded order."""
        padded, after = (np.append(s, np.zeros(WINDOW, s.dtype)) for s in (inputs, targets))
        count = -(-lengths // WINDOW)
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(np.cumsum(lengths) - lengths, count) + nth * WINDOW
        size = np.repeat(lengths, count) - nth * WINDOW
        order, places = self.order.permutation(len(start)), np.arange(WINDOW)
        for at in range(0, len(order), self.batch):
            own = order[at:at + self.batch]
            index = start[own, None] + places
            slope = gradient(self.flat, self.classes, self.features[padded[index]], after[index], places < size[own, None])
            self._step(slope)

    def _step(self, slope: np.ndarray) -> None:
        self.steps += 1
        self.mean += np.float32(0.1) * (slope - self.mean)
        slope *= slope
        self.square += np.float32(0.01) * (slope - self.square)
        rate = self.rate * min(1.0, (200 / self.steps) ** 0.5) / (1 - 0.9**self.steps)
        root = np.sqrt(self.square * np.float32(1 / (1 - 0.99**self.steps)))
        root += np.float32(1e-6)
        self.flat -= np.float32(rate) * self.mean / root
