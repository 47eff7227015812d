"""Fault injection for jobs that fail between writing and committing their output."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from layover.filesystem import StorageDirectory
from layover.sources.versions import COMPLETE


class InjectedFailure(Exception):
    pass


@contextmanager
def stopping_before_commit(after: int = 0) -> Iterator[None]:
    """Allow `after` commits, then fail between writing the next version's files and its commit marker."""
    original_write_text = StorageDirectory.write_text
    commit_counter = itertools.count()

    def write_or_fail(
        directory: StorageDirectory, name: str, text: str, exists_ok: bool = False
    ) -> None:
        if name.endswith(COMPLETE) and next(commit_counter) >= after:
            raise InjectedFailure
        original_write_text(directory, name, text, exists_ok)

    with mock.patch.object(StorageDirectory, "write_text", write_or_fail):
        yield
