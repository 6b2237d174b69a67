"""Leading eigenpairs of an operator known only by its products, by the Jacobi-Davidson method.

All wanted pairs advance together, so one call of the product serves every
pair: a pass over a large table costs the same for one vector as for many.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]


def minres(apply: Product, right: np.ndarray, steps: int, reduction: float) -> np.ndarray:
    """Columns ``x`` with ``apply(x)`` near ``right``, each of the smallest residual in its Krylov space.

    Stops after ``steps`` products, or when every residual has shrunk to ``reduction`` of its first size.
    """
    ratio = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 0)
    first = np.linalg.norm(right, axis=0)
    x, before, way, way_before = (np.zeros_like(right) for _ in range(4))
    v, beta, left = ratio(right, np.broadcast_to(first, right.shape)), np.zeros_like(first), first.copy()
    cos, cos_before, sin, sin_before = np.ones_like(first), np.ones_like(first), np.zeros_like(first), np.zeros_like(first)
    for _ in range(steps):
        image = apply(v)
        alpha = np.sum(v * image, axis=0)
        image = image - alpha * v - beta * before
        after = np.linalg.norm(image, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, after)
        across, far = sin * alpha + cos_before * cos * beta, sin_before * beta
        way, way_before = ratio(v - far * way_before - across * way, np.broadcast_to(length, v.shape)), way
        cos, cos_before, sin, sin_before = ratio(diagonal, length), cos, ratio(after, length), sin
        x += cos * left * way
        left = -sin * left
        v, before, beta = ratio(image, np.broadcast_to(after, v.shape)), v, after
        if np.all(np.abs(left) <= reduction * first):
            break
    return x


def new_directions(vectors: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to the orthonormal columns of ``known``."""
    for _ in range(2):
        vectors = vectors - known @ (known.T @ vectors)
        vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
    basis, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    basis = basis[:, sizes > 1e-6][:, :known.shape[0] - known.shape[1]]
    return np.linalg.qr(basis - known @ (known.T @ basis))[0]


def leading_eigenpairs(product: Product, size: int, count: int, steps: int = 8, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the columns of a matrix by a symmetric operator of
    ``size`` dimensions that has no negative eigenvalues. Each round solves the
    projected correction equations of the open pairs by ``minres``, adds the
    corrections to the search space and takes the best pairs of that space.
    Pairs are locked, largest first, once their residual is at the rounding
    error of doubles. Raises ArithmeticError if ``rounds`` do not suffice.
    """
    count = min(count, size)
    locked, values = np.empty((size, 0)), np.empty(0)
    space = np.linalg.qr(np.random.default_rng(0).standard_normal((size, count)))[0]
    image = product(space)
    for _ in range(rounds):
        gram = space.T @ image
        theta, turn = np.linalg.eigh((gram + gram.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_ = count - len(values)
        residual = image[:, :open_] - space[:, :open_] * theta[:open_]
        residual -= locked @ (locked.T @ residual)
        complete = locked.shape[1] + space.shape[1] == size
        exact = complete | (np.linalg.norm(residual, axis=0) <= 16 * np.sqrt(size) * np.finfo(float).eps * max(theta[0], *values[:1], 0))
        done = open_ if exact.all() else int(np.argmin(exact))
        locked, values = np.hstack([locked, space[:, :done]]), np.append(values, theta[:done])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, residual, theta = space[:, done:], image[:, done:], residual[:, done:], theta[done:]
        open_ -= done
        if space.shape[1] > 4 * count:
            space, image = space[:, :2 * count], image[:, :2 * count]
        fixed = np.hstack([locked, space[:, :open_]])

        def corrected(v: np.ndarray) -> np.ndarray:
            v = v - fixed @ (fixed.T @ v)
            v = product(v) - v * theta[:open_]
            return v - fixed @ (fixed.T @ v)

        added = new_directions(minres(corrected, -residual, steps, 0.01), np.hstack([locked, space]))
        space, image = np.hstack([space, added]), np.hstack([image, product(added)])
    raise ArithmeticError(f"{count - len(values)} of {count} eigenpairs have not converged in {rounds} rounds")
