"""Helpers for building synthetic messages and micro-batches for the streaming tests."""

import json
import os
import time
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from reelwright.sources.tables import SCHEMAS
from tests.support import make_arrow_table


def at(time_of_day: str) -> datetime:
    return datetime.fromisoformat(f"2024-07-01 {time_of_day}")


def make_message(offset: int, topic: str, time_of_day: str, payload) -> tuple:
    return (
        offset,
        topic,
        at(time_of_day),
        json.dumps(payload) if isinstance(payload, dict) else payload,
    )


def program(offset: int, time_of_day: str, sid: str, title: str, **overrides) -> tuple:
    defaults = {
        "contentType": "movie",
        "riskFlag": 0,
        "status": 1,
        "updateTime": str(at(time_of_day)),
    }
    return make_message(
        offset,
        "program",
        time_of_day,
        {"sid": sid, "title": title, **defaults, **overrides},
    )


def make_play_message(
    offset: int, time_of_day: str, uid: str, sid: str, duration: int = 601
) -> tuple:
    defaults = {
        "accountId": "",
        "logType": "play",
        "contentType": "tv",
        "videoGoodsType": "Vip",
        "event": "exit",
    }
    return make_message(
        offset,
        "play",
        time_of_day,
        {"userId": uid, "videoSid": sid, "duration": duration, **defaults},
    )


def make_batches(*batches: list) -> list[pa.Table]:
    return [make_arrow_table(SCHEMAS["topic_messages"], rows) for rows in batches]
