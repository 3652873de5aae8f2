"""Errors raised when input cannot be processed as a whole."""


class SeriesInputError(ValueError):
    """Input that makes a job refuse to run, naming what is wrong."""

    def __init__(self, problem: str, names: list[str]):
        self.problem = problem
        self.names = list(names)
        super().__init__(f"{problem}: {', '.join(self.names)}")


class StarNotLoadedError(RuntimeError):
    """A star folder whose last load did not finish, or that was never loaded."""

    def __init__(self, target: str, state: str | None):
        self.target = target
        self.state = state
        super().__init__(f"no finished load at {target} (state: {state or 'none'})")
