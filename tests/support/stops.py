"""Failure injection for interrupting jobs between writes."""

import pytest
from pyspark.errors import StreamingQueryException

from pricewright.sources.commits import CommitLog

_INJECTED_FAILURE_MESSAGE = "stopped on purpose"


def run_with_injected_failures(job):
    """Run a job to completion, failing and restarting it once before each commit.

    Each failure leaves a complete but uncommitted write behind. Returns the final result and the
    number of injected failures.
    """
    original_finish = CommitLog.finish
    failed_commits = set()

    def finish_on_retry(log, commit):
        commit_key = (log.path, commit.number)
        if commit_key not in failed_commits:
            failed_commits.add(commit_key)
            raise InterruptedError(_INJECTED_FAILURE_MESSAGE)
        original_finish(log, commit)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "finish", finish_on_retry)
        while True:
            try:
                return job(), len(failed_commits)
            except (InterruptedError, StreamingQueryException) as error:
                if _INJECTED_FAILURE_MESSAGE not in str(error):
                    raise
