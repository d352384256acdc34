"""A linear-chain conditional random field with two states, over many token sequences at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Log potentials of the state "toxic": a weight for each kind of evidence, a bias and transitions.

    ``moves`` are the log potentials of clean to toxic (also at the start), toxic to clean, and
    toxic to toxic; clean to clean has none.
    """

    weights: np.ndarray
    bias: float
    moves: np.ndarray

    def potentials(self, evidence: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(evidence @ self.weights + self.bias, -60, 60))

    def marginals(self, toxic: np.ndarray, off: np.ndarray) -> np.ndarray:
        """The probability of "toxic" at each token of the sequences that ``off`` bounds.

        All sequences step forward together, longest first, and then backward.
        """
        enter, leave, stay = np.exp(self.moves)
        lengths = np.diff(off)
        order = np.argsort(-lengths, kind="stable")
        start, lengths = off[:-1][order], lengths[order]
        steps = int(lengths[0]) if len(lengths) else 0
        active = np.searchsorted(-lengths, -np.arange(1, steps + 1), "right")
        forward = np.empty(len(toxic))
        state = np.zeros(len(start))
        for t in range(steps):
            at = start[: active[t]] + t
            a = state[: len(at)]
            on = ((1 - a) * enter + a * stay) * toxic[at]
            forward[at] = state[: len(at)] = on / (1 - a + a * leave + on)
        out = np.empty(len(toxic))
        clean, dirty = np.full(len(start), 0.5), np.full(len(start), 0.5)
        for t in range(steps - 1, -1, -1):
            at = start[: active[t]] + t
            c, d, f = clean[: len(at)], dirty[: len(at)], forward[at]
            out[at] = f * d / (f * d + (1 - f) * c)
            on = toxic[at] * d
            before, under = c + enter * on, leave * c + stay * on
            total = before + under
            clean[: len(at)], dirty[: len(at)] = before / total, under / total
        return out

    @classmethod
    def fit(cls, evidence: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.1, penalty: float = 1e-3) -> Chain:
        """Maximise the likelihood of labelled sequences of one length.

        ``evidence`` is sequences x tokens x kinds, ``labels`` sequences x tokens. The gradient is
        what the labels hold of each potential, less what the model expects.
        """
        n, length, kinds = evidence.shape
        y = labels.astype(float)
        seen = [*(evidence * y[..., None]).sum((0, 1)), y.sum(), y[:, 0].sum() + ((1 - y[:, :-1]) * y[:, 1:]).sum(), (y[:, :-1] * (1 - y[:, 1:])).sum(), (y[:, :-1] * y[:, 1:]).sum()]
        theta = np.r_[np.full(kinds, 0.5), -3.0, -1.0, 0.0, 0.0]
        m, v = np.zeros_like(theta), np.zeros_like(theta)
        off = np.arange(0, n * length + 1, length)
        for step in range(1, steps + 1):
            chain = cls(theta[:kinds], theta[kinds], theta[kinds + 1:])
            single, pairs = chain.expected(evidence.reshape(-1, kinds), off, length)
            model = np.r_[(evidence.reshape(-1, kinds) * single[:, None]).sum(0), single.sum(), pairs]
            slope = (np.array(seen) - model) / n - penalty * theta
            m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
            theta = theta + rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return cls(theta[:kinds], float(theta[kinds]), theta[kinds + 1:])

    def expected(self, evidence: np.ndarray, off: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of the tokens and the expected number of each transition, for one length."""
        enter, leave, stay = np.exp(self.moves)
        toxic = self.potentials(evidence).reshape(-1, length)
        forward, clean, dirty = np.empty_like(toxic), np.ones_like(toxic), np.ones_like(toxic)
        a = np.zeros(len(toxic))
        for t in range(length):
            on = ((1 - a) * enter + a * stay) * toxic[:, t]
            a = forward[:, t] = on / (1 - a + a * leave + on)
        for t in range(length - 1, 0, -1):
            on = toxic[:, t] * dirty[:, t]
            before, under = clean[:, t] + enter * on, leave * clean[:, t] + stay * on
            clean[:, t - 1], dirty[:, t - 1] = before / (before + under), under / (before + under)
        single = forward * dirty / (forward * dirty + (1 - forward) * clean)
        f, on = forward[:, :-1], toxic[:, 1:] * dirty[:, 1:]
        cells = np.stack([(1 - f) * clean[:, 1:], (1 - f) * enter * on, f * leave * clean[:, 1:], f * stay * on])
        cells /= cells.sum(0)
        pairs = cells[1:].sum((1, 2))
        pairs[0] += single[:, 0].sum()
        return single.ravel(), pairs
