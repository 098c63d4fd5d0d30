"""Run a corpus job from the command line: ``python -m ratemill.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from ratemill.command_line import run_job
from ratemill.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {name: getattr(jobs, name) for name in jobs.__all__}
    run_job(
        "ratemill.llm",
        "Prepare a text corpus for training with Spark.",
        jobs_by_name,
        argv,
    )


if __name__ == "__main__":
    main()
