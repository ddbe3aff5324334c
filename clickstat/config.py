"""Settings shared by the batch and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CtrSettings:
    """Time rules of the click-through measurement.

    A click is attributed to an impression with the same ``impr_id`` when it happens
    between the impression and ``attribution_ms`` later, both ends included. Pairs are
    counted in tumbling windows of ``window`` on the impression's time. Streams tolerate
    ``lateness_ms`` of disorder on each input and commit every ``trigger``.
    """

    attribution_ms: int = 15_000
    window: str = "30 seconds"
    lateness_ms: int = 5_000
    trigger: str = "30 seconds"
    # Result files roll at 128 MB, and each trigger closes its files, so none stays open for 15 minutes.
    max_file_bytes: int = 128 * 1024 * 1024
    # A campaign directory gets its ready marker this long after its first commit.
    marker_delay_ms: int = 60_000

    @property
    def window_ms(self) -> int:
        """The tumbling window length in milliseconds."""
        amount, unit = self.window.split()
        scale = {"second": 1_000, "seconds": 1_000, "minute": 60_000, "minutes": 60_000, "hour": 3_600_000, "hours": 3_600_000}
        return int(amount) * scale[unit]

    @property
    def watermark_delay(self) -> str:
        """The delay to give ``withWatermark`` so that only rows more than ``lateness_ms``
        behind are late: Spark treats a row exactly at the watermark as late."""
        return f"{self.lateness_ms + 1} milliseconds"


DEFAULT = CtrSettings()
