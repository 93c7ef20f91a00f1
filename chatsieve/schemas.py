"""Schemas of the logs and tables that the jobs read and write.

``seq`` is a row's position in its own log and is the only field that determines update order.
``ts`` is the producer's UTC timestamp: it is not unique and can decrease as ``seq`` increases.
"""

RECORD = (
    "seq BIGINT, partition_id INT, topic STRING, ts TIMESTAMP_NTZ, "
    "record_key BINARY, record_value BINARY"
)
QUARANTINED_RECORD = f"{RECORD}, problem STRING"
# A marker ends its producer's transaction; non-transactional records have no producer ID.
BROKER_RECORD = f"{RECORD}, producer_id BIGINT, marker STRING"
PAYLOAD = "text STRING, receiver STRING"
MESSAGE = "seq BIGINT, ts TIMESTAMP_NTZ, sender STRING, receiver STRING, text STRING"
DAILY_MESSAGE = f"partition_id INT, {MESSAGE}, sent_on DATE"
BLOCK_LOG = "seq BIGINT, ts TIMESTAMP_NTZ, block_key STRING, reason STRING"
WORD_LOG = "seq BIGINT, ts TIMESTAMP_NTZ, word STRING, flag STRING"
# A rule log may hold typed rows, raw records or both; the other format's columns are read as null.
ANY_BLOCK_LOG = f"{BLOCK_LOG}, record_key BINARY, record_value BINARY"
ANY_WORD_LOG = f"{WORD_LOG}, record_key BINARY, record_value BINARY"
BLOCK_REQUEST = (
    "seq BIGINT, ts TIMESTAMP_NTZ, receiver STRING, sender STRING, reason STRING"
)
VERDICT = "review_id BIGINT, ts TIMESTAMP_NTZ, message_seq BIGINT, abusive BOOLEAN"
DOCUMENT = "doc_id BIGINT, text STRING"

# Default topic names of the four logs, shared with producers and consumers.
MESSAGES_TOPIC = "messages"
OUTPUT_TOPIC = "filtered-messages"
BLOCKS_TOPIC = "blocked-users"
WORDS_TOPIC = "forbidden-words"
