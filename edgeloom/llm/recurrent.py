"""A small bidirectional gated recurrent network in numpy, trained by backpropagation through time.

Arrays are laid out ``(steps, features, sequences)``, so every operation of a step runs over
long contiguous rows. The gates use the piecewise linear sigmoid and the candidate state the
piecewise linear tanh; both need only clipping, which makes scoring cheap, and their
derivatives are constants inside the linear range.

Per step, with input contribution ``x`` (already multiplied by the input weights)::

    z = gate(x_z + U_z h),  r = gate(x_r + U_r h),  c = clip(x_c + r * (U_c h), -1, 1)
    h = z * h + (1 - z) * c

A padding step has ``PAD`` as its ``x_z``: the update gate is then 1, and the state stays.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Input contribution to the update gate that holds the state, for padding steps.
PAD = np.float32(1e4)
SLOPE = np.float32(0.25)


def init_direction(rng: np.random.Generator, inputs: int, hidden: int) -> dict[str, np.ndarray]:
    """Start values of one direction: input weights, recurrent weights and bias."""
    scale = lambda rows, cols: (rng.standard_normal((rows, cols)) / np.sqrt(cols)).astype(np.float32)
    bias = np.zeros((3 * hidden, 1), np.float32)
    bias[:hidden] = 1.0
    return {"W": scale(3 * hidden, inputs), "U": scale(3 * hidden, hidden), "b": bias}


def run_direction(inputs: Callable[[int], np.ndarray], steps: int, U: np.ndarray, n: int,
                  backward: bool, trace: list | None = None) -> np.ndarray:
    """States after every step, ``(steps, hidden, n)``.

    ``inputs(t)`` gives the (3 * hidden, n) input contributions of step t, with the bias.
    ``trace`` collects what training needs.
    """
    hidden = U.shape[1]
    out = np.empty((steps, hidden, n), np.float32)
    h = np.zeros((hidden, n), np.float32)
    a = np.empty((3 * hidden, n), np.float32)
    for t in range(steps - 1, -1, -1) if backward else range(steps):
        x = inputs(t)
        np.matmul(U, h, out=a)
        gates = a[: 2 * hidden]
        gates += x[: 2 * hidden]
        gates *= SLOPE
        gates += np.float32(0.5)
        np.clip(gates, 0, 1, out=gates)
        z, r, u = a[:hidden], a[hidden : 2 * hidden], a[2 * hidden :]
        c = r * u
        c += x[2 * hidden :]
        np.clip(c, -1, 1, out=c)
        if trace is not None:
            trace.append((t, h, z.copy(), r.copy(), u.copy(), c.copy()))
        h = h - c
        h *= z
        h += c
        out[t] = h
    return out


def back_direction(d_out: np.ndarray, U: np.ndarray, trace: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input contributions and of ``U``, from those of the states."""
    steps, hidden, n = d_out.shape
    dx = np.zeros((steps, 3 * hidden, n), np.float32)
    dU = np.zeros_like(U)
    dh = np.zeros((hidden, n), np.float32)
    inside = lambda g: (g > 0) & (g < 1)
    for t, h, z, r, u, c in reversed(trace):
        dh = dh + d_out[t]
        dc = dh * (1 - z) * ((c > -1) & (c < 1))
        dz = dh * (h - c) * inside(z) * SLOPE
        dr = dc * u * inside(r) * SLOPE
        da = np.concatenate([dz, dr, dc * r])
        dx[t] = np.concatenate([dz, dr, dc])
        dU += da @ h.T
        dh = dh * z + U.T @ da
    return dx, dU


class Adam:
    """Adaptive moment steps over a dictionary of arrays, with clipped gradients."""

    def __init__(self, values: dict[str, np.ndarray], rate: float) -> None:
        self.values, self.rate, self.t = values, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in values.items()}
        self.v = {k: np.zeros_like(v) for k, v in values.items()}

    def step(self, grads: dict[str, np.ndarray], clip: float = 1.0) -> None:
        self.t += 1
        norm = np.sqrt(sum(float((g * g).sum()) for g in grads.values()))
        shrink = min(1.0, clip / (norm + 1e-9))
        for k, g in grads.items():
            g = g * np.float32(shrink)
            self.m[k] += 0.1 * (g - self.m[k])
            self.v[k] += 0.01 * (g * g - self.v[k])
            m, v = self.m[k] / (1 - 0.9**self.t), self.v[k] / (1 - 0.99**self.t)
            self.values[k] -= (self.rate * m / (np.sqrt(v) + 1e-7)).astype(np.float32)
