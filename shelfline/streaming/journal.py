"""A streaming job's journal of per-micro-batch read and write metrics and input log offsets.

Each entry is a small JSON file written without a Spark job. It is written within its micro-batch and named by
revision number, so no entry is lost or duplicated after a failure.
"""

import json
import re
import uuid

from shelfline.sources.folders import Folder

ENTRY_SCHEMA = (
    "job string, revision bigint, batch_id bigint, started_at timestamp_ntz, duration_ms bigint, "
    "backlog_records bigint, record_count bigint, rejected_count bigint, order_count bigint, batch_count bigint"
)


class Journal:
    def __init__(self, output: Folder, job_name: str):
        self.folder = output / "metrics"
        self.job_name = job_name
        self._positions: dict[str, int] | None = None
        # Starting revision number for a job that continues writing to an earlier job's tables.
        self.first_revision = 0

    def revisions(self) -> list[int]:
        matches = (
            re.fullmatch(rf"{self.job_name}-(\d+)\.json", name)
            for name in self.folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def positions(self, revision: int) -> dict[str, int]:
        """Return the highest offset read from each log before the current micro-batch."""
        if self._positions is None:
            previous = [
                rev for rev in self.revisions() if self.first_revision < rev < revision
            ]
            self._positions = (
                json.loads(self._entry(previous[-1]).read_text())["positions"]
                if previous
                else {}
            )
        return self._positions

    def record(self, revision: int, positions: dict[str, int], **metrics) -> None:
        previous = self.positions(revision)
        offsets = previous | {
            log: max(offset, previous.get(log, offset))
            for log, offset in positions.items()
        }
        if not self._entry(revision).exists():
            staging_file = self.folder / f"_pending-{uuid.uuid4().hex}"
            staging_file.write_text(
                json.dumps(
                    dict(
                        metrics, job=self.job_name, revision=revision, positions=offsets
                    )
                )
            )
            staging_file.rename(self._entry(revision))
        self._positions = offsets

    def _entry(self, revision: int) -> Folder:
        return self.folder / f"{self.job_name}-{revision:010d}.json"
