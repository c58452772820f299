"""A character-level sequence tagger in numpy: bidirectional LSTM with CRF transitions."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Tags sequences of ``symbols`` input classes with ``tags`` labels.

    All methods take windows of one length, time first: ``x`` is (steps, windows).
    """

    def __init__(self, symbols: int, tags: int, hidden: int = 16, seed: int = 3):
        r = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {f"{name}{side}": r.normal(0, scale, shape) for side in "fb" for name, scale, shape in
                  (("in", 0.3, (symbols, 4 * hidden)), ("re", 0.2, (hidden, 4 * hidden)), ("bias", 0.01, (4 * hidden,)))}
        self.p |= {"out": r.normal(0, 0.2, (2 * hidden, tags)), "out_bias": np.zeros(tags), "move": np.zeros((tags, tags))}

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        steps, n = x.shape
        h, c = np.zeros((n, self.hidden)), np.zeros((n, self.hidden))
        out, kept = np.empty((steps, n, self.hidden)), []
        entry = self.p[f"in{side}"] + self.p[f"bias{side}"]
        for t in range(steps):
            z = entry[x[t]] + h @ self.p[f"re{side}"]
            gates = _sigmoid(z[:, :3 * self.hidden])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * self.hidden:])
            before, c = c, f * c + i * g
            squashed = np.tanh(c)
            kept.append((h, before, i, f, o, g, squashed))
            out[t] = h = o * squashed
        return out, kept

    def _back(self, x: np.ndarray, side: str, kept: list, d_out: np.ndarray, grads: dict) -> None:
        recurrent, steps = self.p[f"re{side}"], len(x)
        dz = np.empty((steps, x.shape[1], 4 * self.hidden))
        dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
        for t in reversed(range(steps)):
            h, before, i, f, o, g, squashed = kept[t]
            dh = dh + d_out[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz[t] = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)])
            dh, dc = dz[t] @ recurrent.T, dc * f
        flat = dz.reshape(-1, 4 * self.hidden)
        seen = np.eye(len(self.p[f"in{side}"]))[x.reshape(-1)]
        before = np.concatenate([step[0] for step in kept])
        grads |= {f"in{side}": seen.T @ flat, f"re{side}": before.T @ flat, f"bias{side}": flat.sum(0)}

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Each tag's score at each step."""
        ahead, kept_f = self._run(x, "f")
        back, kept_b = self._run(x[::-1], "b")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        return both @ self.p["out"] + self.p["out_bias"], (both, kept_f, kept_b)

    def _marginals(self, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each tag's probability at each step, and expected transitions."""
        move, steps = self.p["move"], len(e)
        a, b = np.empty_like(e), np.zeros_like(e)
        a[0] = e[0]
        for t in range(1, steps):
            a[t] = e[t] + _logsum(a[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            b[t] = _logsum(move + (e[t + 1] + b[t + 1])[:, None, :], 2)
        total = _logsum(a[-1], 1)
        pairs = np.exp(a[:-1, :, :, None] + move + (e[1:] + b[1:])[:, :, None, :] - total[None, :, None, None])
        return np.exp(a + b - total[None, :, None]), pairs.sum((0, 1))

    def fit(self, x: np.ndarray, y: np.ndarray, passes: int = 9, batch: int = 48, rate: float = 0.03) -> Tagger:
        """Maximises the tag sequences' likelihood; ``x`` and ``y`` are (windows, steps)."""
        order, k = np.random.default_rng(5), 0
        first, second = ({n: np.zeros_like(v) for n, v in self.p.items()} for _ in range(2))
        for turn in range(passes):
            for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
                xs, ys = x[rows].T, y[rows].T
                e, (both, kept_f, kept_b) = self.scores(xs)
                d, expected = self._marginals(e)
                np.subtract.at(d, (*np.indices(ys.shape), ys), 1)
                np.subtract.at(expected, (ys[:-1], ys[1:]), 1)
                grads = {"out": np.einsum("tnh,tnk->hk", both, d), "out_bias": d.sum((0, 1)), "move": expected}
                d_both = d @ self.p["out"].T
                self._back(xs, "f", kept_f, d_both[:, :, :self.hidden], grads)
                self._back(xs[::-1], "b", kept_b, d_both[::-1, :, self.hidden:], grads)
                k += 1
                for name, g in grads.items():
                    g = np.clip(g / len(rows), -5, 5)
                    first[name] += 0.1 * (g - first[name])
                    second[name] += 0.001 * (g * g - second[name])
                    self.p[name] -= rate * (1 - turn / passes) * (first[name] / (1 - 0.9**k)) / (np.sqrt(second[name] / (1 - 0.999**k)) + 1e-8)
        return self

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window; ``x`` and the result are (windows, steps)."""
        e, _ = self.scores(x.T)
        best, came = e[0], []
        for t in range(1, len(e)):
            options = best[:, :, None] + self.p["move"]
            came.append(options.argmax(1))
            best = options.max(1) + e[t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.array(tags[::-1]).T
