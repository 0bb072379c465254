"""Writing one result to several destinations while computing it once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidewater.session import ensure_checkpoint_dir


@dataclass
class Outcome:
    destination: str
    ok: bool
    error: str | None = None


def write_everywhere(df: DataFrame, destinations: dict[str, Callable[[DataFrame], None]]
                     ) -> list[Outcome]:
    """Write ``df`` with every writer in ``destinations`` and report each outcome.

    The result is checkpointed first (to the session's shared checkpoint
    folder), so every destination reads the same stored rows: the plan runs
    once, and a lost executor cannot make two destinations disagree.  A
    failing destination is reported and does not stop the others.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    outcomes = []
    for name, write in destinations.items():
        try:
            write(stored)
            outcomes.append(Outcome(name, True))
        except Exception as exc:  # a destination's failure is data, reported to the caller
            outcomes.append(Outcome(name, False, f"{type(exc).__name__}: {exc}"))
    return outcomes
