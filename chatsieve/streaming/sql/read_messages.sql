-- Read as a stream, the log holds the same messages as when it is read as a table.
SELECT * FROM ${decode_messages}
