"""Column expressions shared by the operators. All of them run inside the JVM."""

from surgewatch.functions.payload import (
    QUARANTINE_REASONS,
    decode_event_json,
)
from surgewatch.functions.time import (
    epoch_ms_to_timestamp,
    pane_end,
    pane_start,
    utc_date_of_ms,
)

__all__ = [
    "QUARANTINE_REASONS",
    "decode_event_json",
    "epoch_ms_to_timestamp",
    "pane_end",
    "pane_start",
    "utc_date_of_ms",
]
