"""Shapley values as the exact solution of a weighted least-squares problem (Charnes et al., 1988).

Among all additive models of a game that match the value of the grand coalition, the Shapley values best fit the other
coalitions when each is weighted by the Shapley kernel. A coalition is represented as a bitmask of its players.
"""

from fractions import Fraction
from math import comb

Matrix = list[list[Fraction]]


def shapley_weights(n_players: int) -> Matrix:
    """Return, for each player, the coefficient of every coalition's value in that player's Shapley value.

    The normal equations have the same left-hand side for every game and a right-hand side that is linear in the
    coalition values, so they are solved once, in rational arithmetic, with one right-hand column per coalition. The
    empty coalition has value zero.
    """
    grand_coalition = 2**n_players - 1
    players = range(n_players)
    coalitions = range(grand_coalition + 1)
    kernel = [
        _shapley_kernel(n_players, coalition.bit_count()) for coalition in coalitions
    ]
    weighted_design = [
        [kernel[coalition] * (coalition >> player & 1) for coalition in coalitions]
        for player in players
    ]
    gram = [
        [
            sum(row[coalition] for coalition in coalitions if coalition >> player & 1)
            for player in players
        ]
        for row in weighted_design
    ]

    # The last unknown is the Lagrange multiplier of the efficiency constraint: values sum to the grand coalition's value.
    normal_equations = [[*lhs, 1, *rhs] for lhs, rhs in zip(gram, weighted_design)]
    efficiency_constraint = [
        *[1] * n_players,
        0,
        *(coalition == grand_coalition for coalition in coalitions),
    ]
    return _solve_linear_system(
        [
            [Fraction(value) for value in row]
            for row in [*normal_equations, efficiency_constraint]
        ]
    )[:n_players]


def _shapley_kernel(n_players: int, size: int) -> Fraction:
    """Return a coalition's kernel weight. The empty and grand coalitions are matched exactly, so they get zero."""
    if size in (0, n_players):
        return Fraction(0)
    return Fraction(n_players - 1, comb(n_players, size) * size * (n_players - size))


def _solve_linear_system(rows: Matrix) -> Matrix:
    """Solve a nonsingular square system, given as an augmented matrix, by Gauss-Jordan elimination."""
    for col in range(len(rows)):
        pivot = next(i for i in range(col, len(rows)) if rows[i][col])
        rows[col], rows[pivot] = rows[pivot], rows[col]
        pivot_row = [value / rows[col][col] for value in rows[col]]
        rows = [
            [
                value - row[col] * pivot_entry
                for value, pivot_entry in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[col] = pivot_row
    return [row[len(rows) :] for row in rows]
