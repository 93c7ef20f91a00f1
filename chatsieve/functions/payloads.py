"""Validate, parse and serialize the JSON payload of a message record.

Only the first JSON value of a payload is considered. A valid message is an object whose members
are all named ``text`` or ``receiver`` and hold scalars. ``from_json`` is far more permissive, so
the structure is validated with a regex, which is possible because messages are flat.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatsieve import schemas

OK, EMPTY, INVALID = "ok", "empty", "invalid"

MEMBER_NAMES = ("text", "receiver")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Values exceeding the parser's default length limits would silently be read as null.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}


def _member_name_pattern(name: str) -> str:
    """Build a regex for a member name in which any letter may be written as a Unicode escape."""
    return "".join(rf"(?:{letter}|\\u{ord(letter):04x})" for letter in name)


# Quantifiers never backtrack, so input of any length matches in linear time and constant stack.
# Control characters are listed individually because Java matches that faster than a range.
_WHITESPACE = r"[ \t\r\n]*+"
_CONTROL_CHARS = "".join(rf"\x{code:02x}" for code in range(0x20))
_UNESCAPED = rf'[^"\\{_CONTROL_CHARS}]*'
_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING_BODY = rf"(?>{_UNESCAPED})(?:{_ESCAPE}{_UNESCAPED})*+"
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = rf'(?:"{_STRING_BODY}"|{_NUMBER}|true|false|null)'
_NAME = "|".join([*MEMBER_NAMES, *map(_member_name_pattern, MEMBER_NAMES)])
_MEMBER = rf'"(?>{_NAME})"{_WHITESPACE}:{_WHITESPACE}{_SCALAR}{_WHITESPACE}'
_MESSAGE = (
    rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_MEMBER}(?:,{_WHITESPACE}{_MEMBER})*+)?+\}}"
)
_NULL_LITERAL = rf"\A{_WHITESPACE}null\b"


def payload_status(payload: Column) -> Column:
    """Return ``ok`` for a valid message, ``empty`` for no bytes or JSON null, else ``invalid``."""
    json_str = payload.cast("string")
    return (
        F.when(payload.isNull() | (F.octet_length(payload) == 0), EMPTY)
        .when(~F.is_valid_utf8(json_str), INVALID)
        .when(json_str.rlike(_MESSAGE), OK)
        .when(json_str.rlike(_NULL_LITERAL), EMPTY)
        .otherwise(INVALID)
    )


def parse_payload(payload: Column) -> Column:
    """Parse a payload into a ``(text, receiver)`` struct.

    Numbers and booleans become strings. For duplicate keys, the last value is used.
    """
    return F.from_json(payload.cast("string"), schemas.PAYLOAD, _STRICT_JSON_OPTIONS)


def serialize_payload(text: Column, receiver: Column) -> Column:
    """Serialize ``text`` and ``receiver``, in that order, as compact UTF-8 JSON including nulls."""
    members = F.struct(text.alias("text"), receiver.alias("receiver"))
    return F.to_json(members, {"ignoreNullFields": "false"}).cast("binary")


def payload_rejection_reason(payload: Column) -> Column:
    """Return the rejection reason for a payload that ``payload_status`` classifies as invalid."""
    json_str = payload.cast("string")
    members = _parse_members(json_str)
    return (
        F.when(~F.is_valid_utf8(json_str), "malformed UTF-8")
        .when(json_str.rlike(rf"\A{_WHITESPACE}\z"), "only white space")
        .when(~json_str.rlike(rf"\A{_WHITESPACE}\{{"), "not a JSON object")
        .when(members.isNull(), "malformed JSON")
        .when(
            F.exists(members, _is_nested_message_member), "object or array as a value"
        )
        .otherwise("unknown member")
    )


def is_recoverable(payload: Column) -> Column:
    """Return whether a payload has both message members and is valid once extras are dropped."""
    json_str = payload.cast("string")
    members = _parse_members(json_str)
    is_complete = F.size(F.array_intersect(members["key"], _tagged_names())) == len(
        MEMBER_NAMES
    )
    is_flat = ~F.exists(members, _is_nested_message_member)
    return F.coalesce(F.is_valid_utf8(json_str) & is_complete & is_flat, F.lit(False))


def _parse_members(json_str: Column) -> Column:
    """Return all ``(key, value)`` members of a valid JSON object, including duplicates, else null.

    ``from_json`` returns a nested value as JSON text, which is indistinguishable from a string
    with the same content. Every string, including keys, is therefore prefixed with an underscore
    before parsing.
    """
    tagged_json = F.regexp_replace(json_str, r'(?s)"((?:[^"\\]++|\\.)*+"?)', '"_$1')
    members = F.map_entries(
        F.from_json(tagged_json, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    return F.when(F.json_object_keys(json_str).isNotNull(), members)


def _tagged_names() -> Column:
    return F.lit([f"_{name}" for name in MEMBER_NAMES])


def _is_nested_message_member(member: Column) -> Column:
    is_nested = F.coalesce(member["value"].rlike(r"\A[\[{]"), F.lit(False))
    return F.array_contains(_tagged_names(), member["key"]) & is_nested
