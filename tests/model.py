"""Row-by-row Python reference model of the moderation rules, used to verify the Spark code."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from datetime import datetime

PAYLOAD_FIELDS = ("text", "receiver")


def block_key(receiver: str | None, sender: str | None) -> str:
    return ":".join("null" if name is None else name for name in (receiver, sender))


def mask(text: str | None, words: Iterable[str]) -> str | None:
    if text is None:
        return None
    for word in sorted(words, key=str.encode):
        replacement = "*" * (len(word.encode("utf-16-le")) // 2)
        text = re.sub(
            re.escape(word), replacement, text, flags=re.IGNORECASE | re.ASCII
        )
    return text


def table_as_of(log: Iterable[tuple], as_of: datetime = datetime.max) -> dict[str, str]:
    """Return the snapshot of a ``seq, ts, key, value`` changelog as of the given time."""
    sorted_log = sorted(log, key=lambda row: row[0])
    latest = {
        key: value
        for _, ts, key, value in sorted_log
        if key is not None and ts <= as_of
    }
    return {key: value for key, value in latest.items() if value is not None}


def active_words_as_of(
    log: Iterable[tuple], as_of: datetime = datetime.max
) -> list[str]:
    return [word for word, flag in table_as_of(log, as_of).items() if flag == "yes"]


def decode(value: bytes | None) -> tuple[str, str | None, str | None]:
    """Decode a payload into ``(status, text, receiver)``."""
    try:
        root = _parse_first_json_value(value) if value else None
    except ValueError:
        return "invalid", None, None
    if root is None:
        return "empty", None, None
    if not isinstance(root, tuple) or not all(map(_is_message_field, root)):
        return "invalid", None, None
    return "ok", *_extract_message(root)


def recover_payload(value: bytes) -> tuple[str | None, str | None] | None:
    """Return ``(text, receiver)``, ignoring unknown fields, or None if unrecoverable."""
    try:
        root = _parse_first_json_value(value)
    except ValueError:
        return None
    if not isinstance(root, tuple):
        return None
    known_members = [member for member in root if member[0] in PAYLOAD_FIELDS]
    has_all_fields = {name for name, _ in known_members} == set(PAYLOAD_FIELDS)
    return (
        _extract_message(known_members)
        if has_all_fields and all(map(_is_message_field, known_members))
        else None
    )


def _parse_first_json_value(value: bytes) -> object:
    """Parse the first JSON value, with objects as tuples of pairs and numbers as raw strings."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    text = value.decode().lstrip(" \t\r\n")
    if re.match(r"null\w", text):
        raise ValueError("a longer word, not the literal null")
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=str,
        parse_float=str,
        parse_constant=reject_constant,
    )
    return decoder.raw_decode(text)[0]


def _is_message_field(member: tuple[str, object]) -> bool:
    return member[0] in PAYLOAD_FIELDS and not isinstance(member[1], (tuple, list))


def _extract_message(members: Iterable[tuple]) -> tuple[str | None, ...]:
    last_value_by_name = dict(members)
    values = (last_value_by_name.get(name) for name in PAYLOAD_FIELDS)
    return tuple(
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
