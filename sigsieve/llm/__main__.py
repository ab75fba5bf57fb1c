import sys

from sigsieve.cli import discover_jobs, main
from sigsieve.llm import jobs

if __name__ == "__main__":
    sys.exit(
        main(
            jobs=discover_jobs(jobs),
            about="Prepare a text corpus for training on Spark.",
        )
    )
