-- A log that started empty holds exactly the encoded messages.
SELECT * FROM ${encode_messages}
