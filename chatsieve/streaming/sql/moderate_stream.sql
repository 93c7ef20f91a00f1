-- However the stream is cut into batches, the service delivers what the batch job does.
SELECT * FROM ${moderate}
