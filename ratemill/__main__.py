"""Run a job from the command line: ``python -m ratemill JOB DATA_DIR [options]``."""

import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from ratemill import plans
from ratemill.command_line import run_job


def discover_jobs() -> dict[str, Callable]:
    """Return all jobs exported by the modules in ``ratemill.plans``, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def main(argv: Sequence[str] | None = None) -> None:
    run_job(
        "ratemill",
        "Prepare and classify rated records with Spark.",
        discover_jobs(),
        argv,
    )


if __name__ == "__main__":
    main()
