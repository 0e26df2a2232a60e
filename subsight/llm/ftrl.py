"""Follow-the-regularised-leader: online learning of sparse linear weights."""

from __future__ import annotations

import numpy as np


class Ftrl:
    """Weights of shape (features, outputs) with per-coordinate rates and an elastic-net penalty.

    A weight stays exactly zero until the evidence for it outweighs the L1 penalty, so rare
    features do not fit noise.
    """

    def __init__(self, features: int, outputs: int, rate: float = 0.5, l1: float = 1.0, l2: float = 1.0):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.lead = np.zeros((features, outputs))
        self.squares = np.zeros((features, outputs))

    def weights(self, rows=slice(None)) -> np.ndarray:
        lead, squares = self.lead[rows], self.squares[rows]
        shrunk = np.sign(lead) * self.l1 - lead
        return np.where(np.abs(lead) > self.l1, shrunk / ((1 + np.sqrt(squares)) / self.rate + self.l2), 0.0)

    def update(self, rows: np.ndarray, gradient: np.ndarray) -> None:
        """One step; ``rows`` are distinct features and ``gradient`` has a row for each."""
        old, squares = self.weights(rows), self.squares[rows]
        new = squares + gradient ** 2
        self.lead[rows] += gradient - (np.sqrt(new) - np.sqrt(squares)) / self.rate * old
        self.squares[rows] = new
