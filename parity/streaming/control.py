"""Control of streaming jobs."""


class StopRequested(RuntimeError):
    """Raised inside a micro-batch to simulate a failure after its output was written."""
