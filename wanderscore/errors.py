"""Exceptions that stop a job from publishing its output."""


class MissingColumnsError(ValueError):
    """An input table is missing columns declared in its schema."""


class NotEnoughDataError(ValueError):
    """An input has too little data to publish a result."""


class ConcurrentWriteError(RuntimeError):
    """A write was rejected because it would overwrite a concurrent update; retry the job."""

    def __init__(self, table: str):
        super().__init__(f"{table} was changed by another writer after it was read")


class CorruptTableError(RuntimeError):
    """A table has manifests but is missing the first, so its version history cannot be read."""

    def __init__(self, path: str):
        super().__init__(
            f"{path} lacks its first manifest; restore all of its manifests"
        )


class ChangedFileError(ValueError):
    """The rows in source files changed after ingestion."""

    def __init__(self, paths: list[str]):
        super().__init__(
            f"changed after they were taken in: {', '.join(paths)}; restore them, and deliver new"
            " rows under new names"
        )


class MirrorMismatchError(RuntimeError):
    """A source is missing rows present in its mirror, or returned fewer rows than it reported."""

    def __init__(self, table: str, months: list[str]):
        super().__init__(
            f"{table} lost or changed rows of the write months {', '.join(months)}"
        )


class JobsFailedError(RuntimeError):
    """One or more jobs in a run failed, and their downstream jobs were skipped."""

    def __init__(self, failures: dict[str, BaseException]):
        super().__init__(
            "; ".join(f"{job} failed: {error}" for job, error in failures.items())
        )
        self.failures = failures
