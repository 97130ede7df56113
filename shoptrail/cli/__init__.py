"""The ``shoptrail`` CLI: run analysis tasks, batch loads, streaming jobs and built-in queries."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from shoptrail.cli.arguments import build_parser
from shoptrail.cli.commands import LOADS, STREAMS, TASK_JOBS, CommandContext, UsageError
from shoptrail.operators.tasks import TaskError
from shoptrail.schemas import SchemaError

__all__ = ["LOADS", "STREAMS", "TASK_JOBS", "main"]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On an invalid task, source or option, exit with an error message instead of a traceback."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        options.run(CommandContext(options))
    except (SchemaError, TaskError, UsageError) as error:
        raise SystemExit(str(error)) from error
