"""Column expressions shared by the operators; all are built-in Spark functions."""

from tidemark.functions.messages import encode_message, parse_messages
from tidemark.functions.numbers import guarded_percent, value_changed
from tidemark.functions.text import dated_name, object_key
from tidemark.functions.time import (
    from_epoch_seconds,
    shift_days,
    to_epoch_seconds,
    utc_date,
    utc_instant,
    wall_clock,
    whole_seconds,
)

__all__ = [
    "dated_name",
    "encode_message",
    "from_epoch_seconds",
    "guarded_percent",
    "object_key",
    "parse_messages",
    "shift_days",
    "to_epoch_seconds",
    "utc_date",
    "utc_instant",
    "value_changed",
    "wall_clock",
    "whole_seconds",
]
