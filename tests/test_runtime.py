import platform
import subprocess
import sys
from pathlib import Path

import sigsieve

BATCH_WORKER_SCRIPT = """
import resource

import numpy as np

from sigsieve.runtime import settle_worker

settle_worker()
for _ in range(3):
    before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
    activations = [np.ones((1000, 140), np.float32) for _ in range(60)]
    del activations
    print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


def test_configured_worker_reuses_memory_across_batches():
    stdout = subprocess.check_output(
        [sys.executable, "-c", BATCH_WORKER_SCRIPT],
        cwd=Path(sigsieve.__file__).parents[1],
    )
    first_page_faults, *_, last_page_faults = map(int, stdout.split())
    # Only enforced on glibc: other C libraries have different policies for retaining freed memory.
    assert (
        last_page_faults < first_page_faults / 10 or platform.libc_ver()[0] != "glibc"
    )
