SELECT "partition", "offset", key, value, "timestamp" FROM topic_records
