"""Exceptions for unrecoverable job failures."""

from collections.abc import Iterable


class WarehouseError(RuntimeError):
    """Base class for all errors raised by this library."""


class MissingInputError(WarehouseError):
    """A job's inputs are missing or empty. Raised before the job writes anything."""

    def __init__(self, message: str, names: Iterable[str]):
        self.names = list(names)
        super().__init__(f"{message}: {', '.join(self.names)}")


class StaleInputError(WarehouseError):
    """A job's inputs come from different builds of the core layer. Raised before the job writes anything."""

    def __init__(self, names: Iterable[str]):
        self.names = list(names)
        super().__init__(
            f"tables are from an older build and must be rebuilt first: {', '.join(self.names)}"
        )


class StageFailedError(WarehouseError):
    """A stage of a multi-stage job failed, so the downstream stages did not run."""

    def __init__(self, stage: str, failures: Iterable[str]):
        self.stage = stage
        self.failures = list(failures)
        super().__init__(f"stage {stage} failed: {'; '.join(self.failures)}")
