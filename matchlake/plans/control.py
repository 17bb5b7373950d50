"""Graceful job shutdown between steps, and per-step results."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection
from dataclasses import dataclass, field

from matchlake.errors import Stopped
from matchlake.sources.location import Location
from matchlake.sources.run_log import RunLog


class StopSignal:
    """Stop signal checked before each job step. If set, `max_steps` limits how many steps run."""

    def __init__(self, max_steps: int | None = None) -> None:
        self._steps_left = math.inf if max_steps is None else max_steps

    def request(self) -> None:
        """Request a graceful stop: running steps finish, but no new steps start."""
        self._steps_left = 0

    def allows_step(self) -> bool:
        self._steps_left -= 1
        return self._steps_left >= 0

    def before_step(self, step_name: str) -> None:
        if not self.allows_step():
            raise Stopped(f"stopped before {step_name}")


class CallbackRunLog(RunLog):
    """Run log that invokes `callback` after logging an (asset, event type) pair in `triggers`."""

    def __init__(
        self,
        log_dir: Location,
        triggers: Collection[tuple[str, str]],
        callback: Callable[[], None],
    ) -> None:
        super().__init__(log_dir)
        self._moments, self._react = triggers, callback

    def info(self, asset: str, event_type: str, **extra_fields: object) -> None:
        super().info(asset, event_type, **extra_fields)
        if (asset, event_type) in self._moments:
            self._react()


@dataclass(frozen=True)
class Outcome:
    """Result of a run for one table: the rows written, or a skip due to missing input."""

    rows: int = 0
    skipped: bool = False
    figures: dict[str, int] = field(default_factory=dict)
