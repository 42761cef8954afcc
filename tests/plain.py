"""Pure-Python reference implementations of selected jobs, written for clarity rather than speed."""

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import numpy as np

from tests.support import cosines

WINDOW = timedelta(minutes=3)
HOUR = timedelta(hours=1)


def unit_readings(word: str, readings: dict[str, list[str]]) -> list[list[str]]:
    return [
        readings.get(token) or [token.lower()]
        for token in re.findall("[一-龥]|[A-Za-z]+|[0-9]+", word)
    ]


def reference_search_keys(word: str, readings: dict[str, list[str]]) -> dict[str, int]:
    """Map each search key of a word to the maximum number of tokens it covers, by enumerating all spellings."""
    token_readings = unit_readings(word, readings)
    return {
        key: num_tokens
        for num_tokens in range(1, len(token_readings) + 1)
        for parts in product(*token_readings[:num_tokens])
        for key in (
            "".join(parts),
            "".join(parts[:-1]) + parts[-1][0],
            "".join(part[0] for part in parts),
        )
    }


def reference_merge_clusters(
    vectors: np.ndarray, initial_labels: list[int], min_similarity: float = 0.9
) -> list[int]:
    """Return each vector's label after repeatedly merging mutually nearest clusters, comparing all pairs each round."""
    labels = np.array(initial_labels)
    while True:
        cluster_ids = np.unique(labels)
        centroids = np.array(
            [vectors[labels == cluster].mean(axis=0) for cluster in cluster_ids]
        )
        scores = cosines(centroids, centroids).round(9)
        np.fill_diagonal(scores, -np.inf)
        nearest = scores.argmax(axis=1)
        pairs = [
            (a, b)
            for a, b in enumerate(nearest)
            if a < b and nearest[b] == a and scores[a, b] >= min_similarity
        ]
        if not pairs:
            return labels.tolist()
        for a, b in pairs:
            labels[labels == cluster_ids[b]] = cluster_ids[a]


def reference_elastic_net(
    features: np.ndarray, labels: np.ndarray, reg_param: float, l1_ratio: float
) -> np.ndarray:
    """Fit by coordinate descent on standardised features and return the coefficients followed by the intercept."""
    stddevs = np.where(features.std(axis=0) > 1e-12, features.std(axis=0), np.inf)
    columns = ((features - features.mean(axis=0)) / stddevs).T.copy()
    weights = np.zeros(len(columns))
    residuals = labels - labels.mean()
    for _ in range(2000):
        previous_weights = weights.copy()
        for j in np.flatnonzero(np.isfinite(stddevs)):
            unpenalised = weights[j] + columns[j] @ residuals / len(labels)
            new_weight = (
                np.sign(unpenalised)
                * max(abs(unpenalised) - reg_param * l1_ratio, 0)
                / (1 + reg_param * (1 - l1_ratio))
            )
            residuals -= columns[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous_weights).max() < 1e-9:
            break
    return np.append(
        weights / stddevs, labels.mean() - features.mean(axis=0) @ (weights / stddevs)
    )


def closed_windows(
    batches: list[list[tuple]], watermark_delay: timedelta = timedelta(minutes=10)
) -> list[tuple]:
    """Return per-window action counts and closing batch, given one (time, key, content type, action) row per change and key."""
    counts = defaultdict(Counter)
    watermarks = []
    max_event_time = datetime.min + watermark_delay
    for batch in batches:
        for time, key, content_type, action in batch:
            start = time - (time - datetime.min) % WINDOW
            counts[start, key, content_type][
                "late" if start + WINDOW <= max_event_time - watermark_delay else action
            ] += 1
        max_event_time = max([max_event_time, *(time for time, *_ in batch)])
        watermarks.append(max_event_time - watermark_delay)

    def find_closing_batch(start: datetime) -> int | None:
        return next(
            (
                batch_id
                for batch_id, watermark in enumerate(watermarks)
                if start + WINDOW <= watermark
            ),
            None,
        )

    return sorted(
        (*key, n["add"], n["delete"], n["late"], find_closing_batch(key[0]))
        for key, n in counts.items()
    )


def reference_document_expirations(
    write_times: dict[str, datetime],
    batches: list[list[tuple]],
    ttl: timedelta,
    watermark_delay: timedelta,
) -> list[tuple]:
    """Return each document's expiry time, refresh count and eviction batch, given batches of (time, uid) watch events."""
    write_times, refresh_counts, evicted, max_event_time = (
        dict(write_times),
        Counter(),
        {},
        datetime.min + watermark_delay,
    )
    for batch_id, batch in enumerate(batches):
        for time, uid in sorted(batch):
            if (
                uid in write_times
                and uid not in evicted
                and write_times[uid] <= time < write_times[uid] + ttl
            ):
                write_times[uid] = time
                refresh_counts[uid] += 1
            max_event_time = max(max_event_time, time)
        evicted = {
            uid: batch_id
            for uid, time in write_times.items()
            if time + ttl <= max_event_time - watermark_delay
        } | evicted
    return sorted(
        (uid, time + ttl, refresh_counts[uid], evicted.get(uid))
        for uid, time in write_times.items()
    )


def _status(item: dict) -> int | None:
    """Parse the status of a program or group member, or return None if it is invalid or a required field is missing."""
    has_required_fields = all(
        item.get(field) is not None for field in ("sid", "contentType", "title")
    )
    return (
        int(item["status"])
        if has_required_fields
        and re.fullmatch(r"[+-]?\d{1,9}", str(item.get("status")))
        else None
    )


def reference_source_decisions(batches: list[list[tuple]]) -> Counter:
    """Return the add/delete decisions for batches of valid (offset, topic, payload) program and group messages."""
    on_time_messages = {"program": [], "virtual": []}
    max_event_times = {}
    rows = set()
    for batch in batches:
        watermark = (
            min(max_event_times.values()) - HOUR if len(max_event_times) == 2 else None
        )
        for offset, topic, payload in batch:
            body = json.loads(payload)
            time = datetime.fromisoformat(body["updateTime"])
            max_event_times[topic] = max(time, max_event_times.get(topic, time))
            if watermark is None or time > watermark:
                on_time_messages[topic].append((offset, time, body))
            elif topic == "program":
                rows.add(
                    (
                        offset,
                        None,
                        body["sid"],
                        "add" if _status(body) == 1 else "delete",
                        "late",
                    )
                )
    for offset, time, body in on_time_messages["program"]:
        action = "add" if _status(body) == 1 else "delete"
        groups_in_window = (
            (group_offset, group["contents"])
            for group_offset, group_time, group in on_time_messages["virtual"]
            if time <= group_time <= time + HOUR
        )
        groups = {
            group_offset: [member for member in contents if isinstance(member, dict)]
            for group_offset, contents in groups_in_window
        }
        groups = {
            group_offset: members
            for group_offset, members in groups.items()
            if body["sid"] in [member.get("sid") for member in members]
        }
        if not groups:
            rows.add((offset, None, body["sid"], action, "alone"))
        for group_offset, members in groups.items():
            valid_members = [
                member for member in members if _status(member) is not None
            ]
            candidates = [
                (member["sid"], member.get("copyrightCode") == "src_a")
                for member in valid_members
            ]
            if any(
                member.get("copyrightCode") == "src_a" and _status(member) == 1
                for member in members
            ):
                rows |= {
                    (
                        offset,
                        group_offset,
                        sid,
                        "add" if is_preferred else "delete",
                        "preferred",
                    )
                    for sid, is_preferred in candidates
                }
            else:
                rows |= {
                    (offset, group_offset, sid, action, "follows")
                    for sid, _ in candidates
                }
    return Counter(rows)
