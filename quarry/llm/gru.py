"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are (steps, features, batch) and masks (steps, batch); everything runs
in float32 with the batch as the contiguous axis.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class AttentiveGRU:
    """Reads a sequence in both directions and weighs its states into one logit."""

    def __init__(self, features: int, hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {"attend": np.zeros(2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "bias": np.zeros(1)}
        for side in "fb":
            self.weights[f"{side}_in"] = rng.normal(0, 0.4, (3 * hidden, features))
            self.weights[f"{side}_state"] = rng.normal(0, 0.3, (3 * hidden, hidden))
            self.weights[f"{side}_shift"] = np.zeros((3 * hidden, 1))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _run(self, side: str, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
        h, n = self.hidden, x.shape[0]
        w_in, w_state, shift = (self.weights[f"{side}_{p}"] for p in ("in", "state", "shift"))
        state = np.zeros((h, x.shape[2]), dtype=x.dtype)
        states = np.empty((n, h, x.shape[2]), dtype=x.dtype)
        for t in range(n) if side == "f" else range(n - 1, -1, -1):
            given, own = w_in @ x[t] + shift, w_state @ state
            gates = _sigmoid(given[:2 * h] + own[:2 * h])
            stay, reset = gates[:h], gates[h:]
            fresh = np.tanh(given[2 * h:] + reset * own[2 * h:])
            new = state + mask[t] * (1 - stay) * (fresh - state)
            if keep is not None:
                keep.append((t, state, own[2 * h:], stay, reset, fresh))
            states[t] = state = new
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        focus = np.einsum("h,thb->tb", self.weights["attend"], states) + (mask - 1) * np.float32(1e4)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", focus, states)
        return focus, pooled, self.weights["out"] @ pooled + self.weights["bias"]

    def logits(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        states = np.concatenate([self._run(side, x, mask, None) for side in "fb"], axis=1)
        return self._pool(states, mask)[2]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[float, dict]:
        """Mean cross entropy of the labels ``y`` and its gradient for every weight."""
        h, kept = self.hidden, {"f": [], "b": []}
        states = np.concatenate([self._run(side, x, mask, kept[side]) for side in "fb"], axis=1)
        focus, pooled, logit = self._pool(states, mask)
        loss = float(np.mean(np.logaddexp(0, logit) - y * logit))
        error = (_sigmoid(logit) - y) / len(y)
        grads = {"out": pooled @ error, "bias": error.sum(keepdims=True)}
        to_pooled = np.outer(self.weights["out"], error)
        to_focus = np.einsum("hb,thb->tb", to_pooled, states)
        to_focus = focus * (to_focus - (focus * to_focus).sum(axis=0))
        grads["attend"] = np.einsum("tb,thb->h", to_focus, states)
        to_states = focus[:, None] * to_pooled + to_focus[:, None] * self.weights["attend"][:, None]
        for side, part in (("f", slice(0, h)), ("b", slice(h, 2 * h))):
            w_state = self.weights[f"{side}_state"]
            d_in, d_state = np.zeros_like(self.weights[f"{side}_in"]), np.zeros_like(w_state)
            d_shift, carried = np.zeros_like(self.weights[f"{side}_shift"]), 0
            for t, state, own, stay, reset, fresh in reversed(kept[side]):
                total = to_states[t, part] + carried
                d_fresh = total * mask[t] * (1 - stay) * (1 - fresh ** 2)
                d_stay = -total * mask[t] * (fresh - state) * stay * (1 - stay)
                d_reset = d_fresh * own * reset * (1 - reset)
                given = np.concatenate([d_stay, d_reset, d_fresh])
                through = np.concatenate([d_stay, d_reset, d_fresh * reset])
                d_in += given @ x[t].T
                d_shift += given.sum(axis=1, keepdims=True)
                d_state += through @ state.T
                carried = total * (1 - mask[t] * (1 - stay)) + w_state.T @ through
            grads |= {f"{side}_in": d_in, f"{side}_state": d_state, f"{side}_shift": d_shift}
        return loss, grads

    def fit(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, steps: int = 400, batch: int = 256,
            rate: float = 0.01, seed: int = 11) -> float:
        """Adam over random batches; returns the last batch's loss."""
        rng, loss = np.random.default_rng(seed), 0.0
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            take = rng.integers(0, len(y), min(batch, len(y)))
            loss, grads = self.gradients(x[:, :, take], mask[:, take], y[take])
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[k] -= (rate * min(1, 2 - 2 * step / steps) * move).astype(np.float32)
        return loss
