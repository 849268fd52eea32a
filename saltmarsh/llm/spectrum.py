"""Leading eigenvalues and eigenvectors of a symmetric matrix by slicing its spectrum.

By Sylvester's law, the LDL' factors of a matrix shifted by s have as many positive pivots as the matrix has
eigenvalues above s. So counts at a few shifts close in on the k-th largest eigenvalue until it lies alone
between two of them. Rayleigh quotient iteration then converges to it, tripling the right digits each step,
and the two counts prove that the value found is the k-th and no other.
"""

from __future__ import annotations

import numpy as np

SHIFTS = 32  # tried at once when an interval is narrowed
STEPS = 12  # of the iteration, which needs three to five from an isolated interval


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``matrix``."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        length = np.copysign(np.linalg.norm(mirror), mirror[0])
        if length == 0:
            continue
        mirror[0] += length
        mirror /= np.linalg.norm(mirror)
        rest = a[k + 1:, k + 1:]
        image = rest @ mirror
        image = 2 * (image - (mirror @ image) * mirror)
        rest -= np.outer(mirror, image) + np.outer(image, mirror)
        a[k + 1, k] = -length
    return np.diag(a).copy(), np.diag(a, -1).copy()


def counts_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above each shift: the positive pivots of LDL' of the shifted matrix."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot = diagonal[0] - shifts
    found = (pivot > 0).astype(int)
    for d, e in zip(diagonal[1:], beside):
        pivot = d - shifts - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot > 0
    return found


def _apart(vector: np.ndarray, others: np.ndarray) -> np.ndarray:
    """``vector`` at right angles to ``others``, of length 1."""
    for _ in range(2):  # the second pass removes what rounding left of the first
        vector = vector - others.T @ (others @ vector)
        vector = vector / np.linalg.norm(vector)
    return vector


def _iterate(matrix: np.ndarray, shift: float, others: np.ndarray, close: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``; the value and vector that it ends at."""
    one = np.eye(len(matrix))
    vector = _apart(np.random.default_rng(len(others)).standard_normal(len(matrix)), others)
    for step in range(STEPS):
        try:
            vector = _apart(np.linalg.solve(matrix - shift * one, vector), others)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            vector = _apart(np.linalg.solve(matrix - (shift + close) * one, vector), others)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= close:
            break
        if step:  # the first two steps keep the shift, which turns a chance start towards the right vector
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get vectors at right angles to one another. The largest entry of each vector is
    positive, so that reruns agree on its sign. A matrix with fewer rows gives all it has.
    """
    size = len(matrix)
    values, vectors = np.zeros(0), np.zeros((0, size))
    if not size:
        return values, vectors
    diagonal, beside = tridiagonal(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max()) * 1.01 or 1.0  # no eigenvalue lies farther from 0
    close = 4 * np.finfo(float).eps * reach * np.sqrt(size)
    for k in range(1, min(count, size) + 1):
        low, high = -reach, reach  # at least k eigenvalues above the one, fewer above the other
        alone = False
        while True:
            if alone or high - low <= close:
                value, vector = _iterate(matrix, (low + high) / 2, vectors, close)
                if low - close <= value <= high + close:
                    break
                if high - low <= close:
                    raise ArithmeticError(f"eigenvalue {k} near {low} was not reached")
            shifts = np.linspace(low, high, SHIFTS + 2)
            above = counts_above(diagonal, beside, shifts)
            above[0], above[-1] = max(above[0], k), min(above[-1], k - 1)
            place = int(np.flatnonzero(above >= k)[-1])
            low, high = shifts[place], shifts[place + 1]
            alone = above[place] == k and above[place + 1] == k - 1
        vector = vector * np.sign(vector[np.abs(vector).argmax()])
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors
