"""JSON Lines logs of job runs, one file per run and asset: `<logs>/<run id>/<asset>.jsonl`."""

from __future__ import annotations

import json
import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from matchlake.errors import Stopped
from matchlake.sources.location import Location

REQUIRED_FIELDS = (
    "run_id",
    "asset_name",
    "endpoint",
    "severity",
    "event_type",
    "message",
    "ts",
)

_logger = logging.getLogger("matchlake")

# Object stores do not support appends, so the file is rewritten for each line. Long logs roll
# over to `<asset>.2.jsonl` and so on.
_LINES_PER_FILE = 1000


class RunLog:
    """Structured log for one run. Each line is written synchronously to storage and `logging`.

    Threads may log concurrently as long as they log to different assets.
    """

    def __init__(self, log_dir: Location) -> None:
        self.run_id = uuid.uuid4().hex[:12]
        self.folder = log_dir / self.run_id
        self._lines: dict[str, list[str]] = defaultdict(list)

    def info(self, asset: str, event_type: str, **extra_fields: object) -> None:
        self._add(logging.INFO, asset, event_type, extra_fields)

    def warning(self, asset: str, event_type: str, **extra_fields: object) -> None:
        self._add(logging.WARNING, asset, event_type, extra_fields)

    @contextmanager
    def stage(self, asset: str, **extra_fields: object) -> Iterator[dict[str, object]]:
        """Log a stage's start and end. Metrics added to the yielded dict are logged on success."""
        self.info(asset, "stage_start", **extra_fields)
        start_time = time.monotonic()
        metrics: dict[str, object] = {}
        try:
            yield metrics
        except Stopped as stop:
            self.warning(asset, "stage_stopped", message=str(stop))
            raise
        except Exception as error:
            self._add(logging.ERROR, asset, "stage_failed", {"message": str(error)})
            raise
        self.info(
            asset,
            "stage_complete",
            seconds=round(time.monotonic() - start_time, 3),
            **metrics,
        )

    def _add(
        self, level: int, asset: str, event_type: str, extra_fields: dict[str, object]
    ) -> None:
        required_fields = {
            "run_id": self.run_id,
            "asset_name": asset,
            "endpoint": "",
            "severity": logging.getLevelName(level),
            "event_type": event_type,
            "message": event_type,
            "ts": f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%S.%fZ}",
        }
        line = json.dumps(required_fields | extra_fields, default=str)
        lines = self._lines[asset]
        file_index = len(lines) // _LINES_PER_FILE
        lines.append(f"{line}\n")
        file_name = (
            f"{asset}.{file_index + 1}.jsonl" if file_index else f"{asset}.jsonl"
        )
        (self.folder / file_name).rewrite_text(
            "".join(lines[file_index * _LINES_PER_FILE :])
        )
        _logger.log(level, line)
