"""Configuration for a single load or export run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from fibershift.functions.clock import format_path_timestamp
from fibershift.operators.ordering import Page
from fibershift.sinks.transport import RestTransport

# Jobs never read the system clock. This fixed default run time keeps dry runs comparable.
DRY_RUN_TIME = datetime(2024, 3, 18, 12, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Run:
    """Run options. Rerunning a job with the same options resumes it. The defaults perform a full offline dry run.

    Attributes:
        out_dir: Output directory for documents, replies, reports and logs. Use one directory per target, because
            its stored replies determine what is resent. Defaults to a new folder in the shared checkpoint directory.
        time: Timestamp used in folder names and documents.
        page: Limits the job to one page of its rows.
        macs: Limits the fiber load to these ONUs, given as a comma-separated string or a single-column DataFrame.
        transport: Sends documents to the target. Defaults to a stub that simulates the target.
        retry: Whether a restart retries documents that this same run already posted unsuccessfully.
    """

    out_dir: str | None = None
    time: datetime = DRY_RUN_TIME
    page: Page | None = None
    macs: str | DataFrame | None = None
    transport: RestTransport | None = None
    retry: bool = True

    @property
    def stamp(self) -> str:
        return format_path_timestamp(self.time)

    @property
    def label(self) -> str:
        """The label for this run's folders. Includes the page so that pages with the same run time do not collide."""
        return (
            self.stamp
            if self.page is None
            else f"{self.stamp}_offset{self.page.offset}_limit{self.page.limit}"
        )
