"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of A - sI has the eigenvectors of A and the signs of its
eigenvalues about s, so half of it plus the identity projects on all
eigenvectors above s. That splits A into two smaller matrices, and these are
split in turn until single components are left. Polar factors come from the QR
based dynamically weighted Halley iteration (QDWH), which needs about six steps
however close an eigenvalue lies to s.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
SHIFTS = (0.0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53, 0.67, -0.71)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of the polar decomposition of a square matrix."""
    n = len(a)
    x, least, unit = a / np.linalg.norm(a), EPS, np.eye(n)
    for _ in range(12):
        square = least * least
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = np.sqrt(1 + d)
        alpha = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        beta = (alpha - 1) ** 2 / 4
        gamma = alpha + beta - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(gamma) * x, unit]))
        after = beta / gamma * x + (alpha - beta / gamma) / np.sqrt(gamma) * q[:n] @ q[n:].T
        done = np.linalg.norm(after - x) < EPS ** (1 / 3) and abs(1 - least) < 10 * EPS
        x, least = after, min(1.0, least * (alpha + beta * square) / (1 + gamma * square))
        if done:
            break
    return x


def _halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift
    near the mean eigenvalue; None if no shift tells eigenvalues apart."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    for shift in SHIFTS:
        sign = polar_factor(a - (mean + shift * spread) * np.eye(n))
        projector = (sign + sign.T) / 4 + np.eye(n) / 2
        above = round(np.trace(projector))
        if 0 < above < n and np.linalg.norm(projector @ projector - projector) < 1e-10 * n:
            q = np.linalg.qr(projector @ np.random.default_rng(n).standard_normal((n, above)))[0]
            q = np.linalg.qr(projector @ q, mode="complete")[0]  # once more, for full accuracy
            return q[:, :above], q[:, above:]
    return None


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns."""
    whole = np.linalg.norm(a)
    values, vectors, open_ = [], [], [(a, np.eye(len(a)))] if len(a) else []
    while open_:
        part, basis = open_.pop()
        n = len(part)
        apart = np.linalg.norm(part - np.trace(part) / n * np.eye(n))
        halves = None if apart <= n * EPS * whole else _halves(part)
        if halves is None:  # one component, or several with equal eigenvalues
            values += np.diag(part).tolist()
            vectors += list(basis.T)
            continue
        for half in halves:
            inner = half.T @ part @ half
            open_.append(((inner + inner.T) / 2, basis @ half))
    order = np.argsort(values)[::-1]
    return np.array(values)[order], np.array(vectors).reshape(len(a), len(a))[order].T
