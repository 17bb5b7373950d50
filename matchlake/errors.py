"""Exceptions raised by jobs; the CLI exits with status 1 on any of them."""


class JobFailed(Exception):
    """Base class for expected job failures."""


class MissingInput(JobFailed):
    """A required input folder or table is missing."""


class CheckFailed(JobFailed):
    """A data quality check found violations."""


class LoadRolledBack(JobFailed):
    """A database load failed and was rolled back, leaving the existing data unchanged."""


class Stopped(JobFailed):
    """The job stopped on request. Completed writes are kept, and rerunning the job resumes it."""
