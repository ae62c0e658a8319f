"""Dense networks as parameter lists: forward pass, gradients, row layout.

A network is a list of layers (W, b) with W of shape (inputs, outputs); the
hidden layers and the output use one activation each. The same NumPy code
scores rows inside Spark tasks and computes per-partition gradient sums.
Hidden layers are computed in the type of the weights, the output in doubles.
Parameters travel as rows ``(layer, kind, i, j, value)``: kind 'weight'
with input i and output j, or 'bias' with i null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

EPS = 1e-15


def _act(name: str, z: np.ndarray) -> np.ndarray:
    """The activations of z, which may be overwritten."""
    if name == "sigmoid":
        out = np.negative(z, out=z)
        with np.errstate(over="ignore"):  # 1 / (1 + inf) is the 0 that it should be
            np.exp(out, out=out)
        out += 1.0
        return np.reciprocal(out, out=out)
    if name == "relu":
        return np.maximum(z, 0.0)
    if name == "softmax":
        shifted = z - z.max(axis=1, keepdims=True)
        e = np.exp(shifted)
        return e / e.sum(axis=1, keepdims=True)
    if name == "linear":
        return z
    raise ValueError(f"unknown activation {name}")


@dataclass
class Network:
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    hidden: str = "sigmoid"
    output: str = "sigmoid"
    # Optional input standardization applied before the first layer.
    shift: np.ndarray | None = None
    scale: np.ndarray | None = None
    meta: dict = field(default_factory=dict)

    @property
    def sizes(self) -> list[int]:
        return [self.weights[0].shape[0]] + [w.shape[1] for w in self.weights]

    @property
    def n_params(self) -> int:
        return sum(w.size + b.size for w, b in zip(self.weights, self.biases))

    def prepare(self, x: np.ndarray) -> np.ndarray:
        if self.shift is not None:
            x = (x - self.shift) / self.scale
        return x

    def forward(self, x: np.ndarray) -> list[np.ndarray]:
        """Activations of every layer, input first."""
        acts = [self.prepare(x).astype(self.weights[0].dtype, copy=False)]
        last = len(self.weights) - 1
        for l, (w, b) in enumerate(zip(self.weights, self.biases)):
            z = acts[-1] @ w
            z += b
            acts.append(_act(self.output, z.astype(float, copy=False)) if l == last else _act(self.hidden, z))
        return acts

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.forward(x)[-1]

    # -- flat parameter vector -------------------------------------------------
    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in zip(self.weights, self.biases)])

    def with_flat(self, theta: np.ndarray) -> "Network":
        ws, bs, pos = [], [], 0
        for w, b in zip(self.weights, self.biases):
            ws.append(theta[pos:pos + w.size].reshape(w.shape)); pos += w.size
            bs.append(theta[pos:pos + b.size].copy()); pos += b.size
        return Network(ws, bs, self.hidden, self.output, self.shift, self.scale, dict(self.meta))

    def is_weight(self) -> np.ndarray:
        """1 for weights and 0 for biases, in the order of flat()."""
        return np.concatenate([np.concatenate([np.ones(w.size), np.zeros(b.size)])
                               for w, b in zip(self.weights, self.biases)])

    # -- binary log loss and its gradient (sigmoid output) --------------------
    def log_loss_grad(self, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
        """Sum over rows of the clipped log loss and of its parameter gradient."""
        acts = self.forward(x)
        p = acts[-1][:, 0]
        q = np.clip(p, EPS, 1.0 - EPS)
        loss = float(-(y * np.log(q) + (1.0 - y) * np.log(1.0 - q)).sum())
        inside = ((p > EPS) & (p < 1.0 - EPS)).astype(float)
        delta = ((p - y) * inside)[:, None]
        return loss, self._backward(acts, delta)

    def cross_entropy_grad(self, x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
        """Sum over rows of softmax cross-entropy and its gradient (y: class ids)."""
        acts = self.forward(x)
        p = acts[-1]
        rows = np.arange(len(y))
        loss = float(-np.log(np.clip(p[rows, y], EPS, 1.0)).sum())
        delta = p.copy()
        delta[rows, y] -= 1.0
        return loss, self._backward(acts, delta)

    def _backward(self, acts: list[np.ndarray], delta: np.ndarray) -> np.ndarray:
        grads_w, grads_b = [None] * len(self.weights), [None] * len(self.weights)
        delta = delta.astype(acts[0].dtype, copy=False)
        ones = np.ones(len(delta), delta.dtype)
        for l in range(len(self.weights) - 1, -1, -1):
            grads_w[l] = acts[l].T @ delta
            grads_b[l] = ones @ delta
            if l > 0:
                back = delta @ np.ascontiguousarray(self.weights[l].T)  # as a view it takes several times as long
                a = acts[l]
                if self.hidden == "sigmoid":
                    back *= a
                    back *= 1.0 - a
                    delta = back
                elif self.hidden == "relu":
                    delta = back * (a > 0)
                else:
                    delta = back
        return np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in zip(grads_w, grads_b)])

    # -- row layout ------------------------------------------------------------
    def folded(self) -> "Network":
        """The same function with the input standardization folded into the
        first layer, so it scores raw inputs."""
        if self.shift is None:
            return self
        w0 = self.weights[0] / self.scale[:, None]
        b0 = self.biases[0] - (self.shift / self.scale) @ self.weights[0]
        return Network([w0] + self.weights[1:], [b0] + self.biases[1:], self.hidden, self.output,
                       None, None, dict(self.meta))

    def to_rows(self) -> list[tuple]:
        """(layer, kind, i, j, value) for every parameter of the folded network."""
        net = self.folded()
        rows = []
        for l, (w, b) in enumerate(zip(net.weights, net.biases)):
            for i in range(w.shape[0]):
                for j in range(w.shape[1]):
                    rows.append((l, "weight", i, j, float(w[i, j])))
            for j in range(b.shape[0]):
                rows.append((l, "bias", None, j, float(b[j])))
        return rows


def network_from_rows(rows, hidden: str = "sigmoid", output: str = "sigmoid") -> Network:
    """Rebuild a network from (layer, kind, i, j, value) records."""
    rows = list(rows)
    n_layers = 1 + max(int(r[0]) for r in rows)
    shapes_in = [0] * n_layers
    shapes_out = [0] * n_layers
    for layer, kind, i, j, _ in rows:
        shapes_out[layer] = max(shapes_out[layer], int(j) + 1)
        if kind == "weight":
            shapes_in[layer] = max(shapes_in[layer], int(i) + 1)
    ws = [np.zeros((shapes_in[l], shapes_out[l])) for l in range(n_layers)]
    bs = [np.zeros(shapes_out[l]) for l in range(n_layers)]
    for layer, kind, i, j, value in rows:
        if kind == "weight":
            ws[layer][int(i), int(j)] = value
        else:
            bs[layer][int(j)] = value
    return Network(ws, bs, hidden, output)


def random_network(sizes: list[int], seed: int, init: str = "normal",
                   hidden: str = "sigmoid", output: str = "sigmoid", spread: float = 1.0) -> Network:
    """Weights and biases from a seeded generator: 'normal' draws every parameter
    with mean 0 and standard deviation ``spread``; 'glorot' draws weights uniformly in
    +-sqrt(6 / (fan_in + fan_out)) with zero biases; 'zeros' is all zero."""
    rng = np.random.default_rng(seed)
    ws, bs = [], []
    for n_in, n_out in zip(sizes[:-1], sizes[1:]):
        if init == "normal":
            ws.append(spread * rng.standard_normal((n_in, n_out)))
            bs.append(spread * rng.standard_normal(n_out))
        elif init == "glorot":
            limit = np.sqrt(6.0 / (n_in + n_out))
            ws.append(rng.uniform(-limit, limit, (n_in, n_out)))
            bs.append(np.zeros(n_out))
        elif init == "zeros":
            ws.append(np.zeros((n_in, n_out)))
            bs.append(np.zeros(n_out))
        else:
            raise ValueError(f"unknown init {init}")
    return Network(ws, bs, hidden, output)
