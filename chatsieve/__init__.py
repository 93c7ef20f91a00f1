"""Chat moderation on Spark: drop the messages of blocked senders and mask forbidden words."""

from chatsieve.operators.codec import classify_records, decode_messages, encode_messages
from chatsieve.operators.dictionary import Dictionary
from chatsieve.operators.moderation import Rules
from chatsieve.session import build_session
from chatsieve.sources.tables import Tables

__all__ = [
    "Dictionary",
    "Rules",
    "Tables",
    "build_session",
    "classify_records",
    "decode_messages",
    "encode_messages",
]
