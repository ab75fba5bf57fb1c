"""Per-step snapshots of training state, so that an interruption loses at most the step in progress."""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from numpy.typing import ArrayLike

from sigsieve.sources import files
from sigsieve.sources.commits import CommitLog


@dataclass(frozen=True)
class SnapshotStore:
    """Stores named arrays for each training step, starting at 0. Partially written snapshots are ignored."""

    commits: CommitLog

    def save(self, step_no: int, arrays: Mapping[str, ArrayLike]) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, step_no=step_no, **arrays)
        with self.commits.commit(step_no) as commit_dir:
            files.write_bytes(
                self.commits.spark, f"{commit_dir}/step.npz", buffer.getvalue()
            )

    def __iter__(self) -> Iterator[Mapping[str, np.ndarray]]:
        """Iterate over snapshots in step order, deduplicating steps saved by identical concurrent training runs."""
        payloads = (
            files.read_bytes(self.commits.spark, f"{commit_dir}/step.npz")
            for commit_dir in self.commits.folders()
        )
        snapshots = (np.load(io.BytesIO(payload)) for payload in payloads)
        return (
            next(duplicates)
            for _, duplicates in groupby(
                snapshots, key=lambda arrays: int(arrays["step_no"])
            )
        )
