"""Streaming state updates for a single ``uid`` with a time to live (TTL). All times are in microseconds."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState


def apply_ttl_refreshes(
    last_write_time: int, refresh_times: np.ndarray, ttl: int
) -> tuple[int, int]:
    """Apply a batch of refreshes and return the new last write time and the number of refreshes applied.

    A refresh applies only at or after the last write and before its expiry, so all refreshes after the first gap
    of at least ``ttl`` are ignored.
    """
    write_times = np.concatenate(
        [[last_write_time], np.sort(refresh_times[refresh_times >= last_write_time])]
    )
    gap_idx = np.flatnonzero(np.diff(write_times) >= ttl)
    n_applied = gap_idx[0] if len(gap_idx) else len(write_times) - 1
    return int(write_times[n_applied]), int(n_applied)


def update_ttl_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, ttl: int
) -> Iterator:
    """Update a key's state from its ``time`` and ``creates`` rows. On expiry, emit the key and remove its state.

    The state holds the last write time and the refresh count. The watermark must be in microseconds.
    """
    events = pd.concat(batch[["time", "creates"]] for batch in batches)
    event_times = events["time"].to_numpy(np.int64)
    is_create = events["creates"].to_numpy(bool)
    if not state.exists and not is_create.any():
        return
    last_write_time, n_refreshes = (
        state.get if state.exists else (int(event_times[is_create].max()), 0)
    )
    if last_write_time + ttl <= state.getCurrentWatermarkMs():
        state.remove()
        yield pd.DataFrame(
            {"uid": key, "written": last_write_time, "n_refreshes": n_refreshes}
        )
        return
    last_write_time, n_applied = apply_ttl_refreshes(
        last_write_time, event_times[~is_create], ttl
    )
    state.update((last_write_time, n_refreshes + n_applied))
    # Subtract 1 because a timeout fires only once the watermark is strictly past it.
    state.setTimeoutTimestamp(last_write_time + ttl - 1)
