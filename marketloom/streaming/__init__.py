"""Structured Streaming forms of the scoring jobs.

Sources are file streams over table folders. Stateless scoring streams run
each micro-batch through the same DataFrame code as the batch jobs inside
``foreachBatch`` and write it to a folder named by the batch id, so a batch
replayed after a restart overwrites its own output instead of adding to it.
Readers keep, per key, the rows of the earliest batch that produced the
key, so a record that arrives twice still yields one result. Session
windows are a stateful aggregation with a watermark and an exactly-once
file sink.
"""
