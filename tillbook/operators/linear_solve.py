"""Matrix-free preconditioned conjugate gradient solver for symmetric linear systems."""

from collections.abc import Callable

import numpy as np

LinearMap = Callable[[np.ndarray], np.ndarray]


def conjugate_gradients(
    matvec: LinearMap,
    precondition: LinearMap,
    residual: np.ndarray,
    tolerance: np.ndarray,
) -> np.ndarray:
    """Solve `matvec(x) = b`, where `b` is passed as the initial `residual`.

    Runs at most one iteration per unknown and returns the last iterate if it does not converge.
    """
    solution = np.zeros_like(residual)
    preconditioned = precondition(residual)
    direction = preconditioned
    for _ in residual:
        product = matvec(direction)
        rho = residual @ preconditioned
        if (curvature := direction @ product) <= 0:
            break
        solution = solution + rho / curvature * direction
        residual = residual - rho / curvature * product
        if (np.abs(residual) < tolerance).all():
            break
        preconditioned = precondition(residual)
        direction = preconditioned + residual @ preconditioned / rho * direction
    return solution


def build_tree_solver(
    diagonal: np.ndarray, parents: np.ndarray, weights: np.ndarray
) -> LinearMap:
    """Build a solver for a diagonally dominant matrix whose off-diagonal entries form a forest.

    Row `i` has the entry `-weights[i]` in column `parents[i] < i`. Roots have a weight of 0.
    """
    pivots = diagonal.copy()
    children = np.flatnonzero(weights)
    for child in children[::-1]:
        pivots[child] = max(pivots[child], weights[child])
        pivots[parents[child]] -= weights[child] ** 2 / pivots[child]

    def solve(rhs: np.ndarray) -> np.ndarray:
        solution = rhs.copy()
        multipliers = weights / pivots
        for child in children[::-1]:
            solution[parents[child]] += multipliers[child] * solution[child]
        solution /= pivots
        for child in children:
            solution[child] += multipliers[child] * solution[parents[child]]
        return solution

    return solve
