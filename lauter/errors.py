"""Job exceptions. `JobFailed` indicates a data or source problem and is not retryable."""


class JobFailed(Exception):
    """A job aborted before publishing. Its target tables are unchanged."""


class NoCommittedRun(JobFailed):
    """The raw layer has no valid committed run to read."""


class IngestFailed(JobFailed):
    """A run ended without a commit."""


class WriteFailed(Exception):
    """New rows could not be written. The table is unchanged, and later writes are not affected."""

    def __init__(self, table_name: str, cause: str):
        super().__init__(f"Could not write {table_name}: {cause}")
        self.table_name, self.cause = table_name, cause


class UnwritablePartition(WriteFailed, JobFailed):
    """A row's partition value cannot be used as a directory name."""


class ChecksFailed(JobFailed):
    """At least one blocking data quality check failed."""

    def __init__(self, subject: str, check_names: list[str]):
        super().__init__(f"{subject} failed these checks: {', '.join(check_names)}")
        self.check_names = check_names
