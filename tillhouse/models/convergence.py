"""Convergence check that a fit stopped on its tolerance rather than the iteration limit."""

# Far more than any fit needs. It only stops a non-converging fit from running forever.
MAX_ITERATIONS = 1000


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches ``MAX_ITERATIONS`` without meeting its tolerance."""


def check_converged(model_name: str, iterations: int) -> None:
    """Raise ``NotConvergedError`` if ``iterations`` reached ``MAX_ITERATIONS``."""
    if iterations >= MAX_ITERATIONS:
        raise NotConvergedError(
            f"{model_name} did not converge in {iterations} iterations"
        )
