"""Long-running jobs on the message topic, the page feed and the prediction log.

Sources are Kafka topics in production and folders of files in tests; both
give the same ``key, value, topic, partition, offset, timestamp`` columns.
Every sink here is replay-safe: file sinks are exactly-once through their
commit log, and ``foreachBatch`` writers overwrite one folder per batch id,
so a batch replayed after a failure replaces its earlier output.
"""
