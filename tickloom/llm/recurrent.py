"""A small bidirectional recurrent network with attention pooling, in numpy.

Two gated recurrent units read a window of words forwards and backwards;
attention weighs their states, and the weighted mean gives one logit.
"""

from __future__ import annotations

import numpy as np

WINDOW = 32
INPUTS = 12
HIDDEN = 8


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def new_parameters(n_rows: int, seed: int = 7) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    scaled = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    own = {"rows": 0.1 * scaled(n_rows, INPUTS) * np.sqrt(n_rows, dtype=np.float32), "attention": scaled(2 * HIDDEN),
           "out": scaled(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
    for way in ("f", "b"):
        own |= {f"{way}_in": scaled(INPUTS, 3 * HIDDEN), f"{way}_gates": scaled(HIDDEN, 2 * HIDDEN),
                f"{way}_state": scaled(HIDDEN, HIDDEN), f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return own


def read_one_way(p: dict, way: str, x: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each word of ``x`` (word, window, input); where ``mask`` is
    0 there is no word, and the state stays."""
    inputs = x @ p[f"{way}_in"] + p[f"{way}_bias"]
    state = np.zeros((x.shape[1], HIDDEN), np.float32)
    states = np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(len(x)) if way == "f" else range(len(x) - 1, -1, -1):
        gates = sigmoid(inputs[t, :, :2 * HIDDEN] + state @ p[f"{way}_gates"])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        inner = state @ p[f"{way}_state"]
        new = np.tanh(inputs[t, :, 2 * HIDDEN:] + reset * inner)
        if trace is not None:
            trace.append((t, state, keep, reset, inner, new))
        state = state + mask[t][:, None] * (1 - keep) * (new - state)
        states[t] = state
    return states


def pool(p: dict, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = np.exp(np.clip(states @ p["attention"], -30, 30)) * mask + 1e-9
    weights /= weights.sum(axis=0)
    return weights, np.einsum("tb,tbh->bh", weights, states)


def logits(p: dict, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
    states = np.concatenate([read_one_way(p, way, x, mask) for way in "fb"], axis=2)
    return pool(p, states, mask)[1] @ p["out"] + p["bias"]


def gradients(p: dict, x: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray, np.ndarray]:
    """Gradients of the mean log loss, also for ``x``, and the logits."""
    traces = {way: [] for way in "fb"}
    states = np.concatenate([read_one_way(p, way, x, mask, traces[way]) for way in "fb"], axis=2)
    weights, pooled = pool(p, states, mask)
    out = pooled @ p["out"] + p["bias"]
    d_out = ((sigmoid(out) - labels) / len(labels)).astype(np.float32)
    g = {"out": pooled.T @ d_out, "bias": d_out.sum(keepdims=True)}
    d_pooled = d_out[:, None] * p["out"]
    d_weights = np.einsum("bh,tbh->tb", d_pooled, states)
    d_scores = weights * (d_weights - (weights * d_weights).sum(axis=0))
    g["attention"] = np.einsum("tb,tbh->h", d_scores, states)
    d_states = weights[:, :, None] * d_pooled + d_scores[:, :, None] * p["attention"]
    d_x = np.zeros_like(x)
    for k, way in enumerate("fb"):
        own = d_states[:, :, k * HIDDEN:(k + 1) * HIDDEN]
        d_inputs = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32)
        g_gates, g_state = np.zeros_like(p[f"{way}_gates"]), np.zeros_like(p[f"{way}_state"])
        d_state = np.zeros((x.shape[1], HIDDEN), np.float32)
        for t, before, keep, reset, inner, new in reversed(traces[way]):
            d_state = d_state + own[t]
            m = mask[t][:, None]
            d_new = d_state * m * (1 - keep) * (1 - new * new)
            d_keep = -d_state * m * (new - before) * keep * (1 - keep)
            d_reset = d_new * inner * reset * (1 - reset)
            d_gates = np.concatenate([d_keep, d_reset], axis=1)
            d_inputs[t] = np.concatenate([d_gates, d_new], axis=1)
            g_gates += before.T @ d_gates
            g_state += before.T @ (d_new * reset)
            d_state = d_state * (1 - m * (1 - keep)) + d_gates @ p[f"{way}_gates"].T + (d_new * reset) @ p[f"{way}_state"].T
        flat = d_inputs.reshape(-1, 3 * HIDDEN)
        g |= {f"{way}_gates": g_gates, f"{way}_state": g_state, f"{way}_bias": flat.sum(axis=0),
              f"{way}_in": x.reshape(-1, INPUTS).T @ flat}
        d_x += d_inputs @ p[f"{way}_in"].T
    return g, d_x, out


class Adam:
    """Gradient steps scaled by each parameter's own history."""

    def __init__(self, parameters: dict, rate: float = 0.01):
        self.p, self.rate, self.t = parameters, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in parameters.items()}
        self.square = {k: np.zeros_like(v) for k, v in parameters.items()}

    def step(self, gradients: dict) -> None:
        self.t += 1
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            self.p[k] -= self.rate * (self.mean[k] / (1 - 0.9 ** self.t)) / (
                np.sqrt(self.square[k] / (1 - 0.999 ** self.t)) + 1e-8)
