"""Convergence warnings for iterative solvers."""

import warnings


class ConvergenceWarning(UserWarning):
    """A solver reached its scan limit before converging. Use the ``error`` warning filter to make this fatal."""


def warn_if_not_converged(n_unconverged: int, label: str, max_scans: int) -> None:
    """Issue a ``ConvergenceWarning`` if any fits have not converged."""
    if n_unconverged:
        message = f"{n_unconverged} {label} had not converged after {max_scans} scans; raise max_scans to finish them"
        warnings.warn(message, ConvergenceWarning, stacklevel=2)
