SELECT partition, "offset", key, value, timestamp
FROM topic_records AS record
WHERE NOT EXISTS (
  SELECT 1
  FROM topic_records AS earlier
  WHERE earlier.partition = record.partition
    AND earlier."offset" < record."offset"
    AND earlier.key IS NOT DISTINCT FROM record.key
    AND earlier.value IS NOT DISTINCT FROM record.value
    AND abs(epoch_us(earlier.timestamp) - epoch_us(record.timestamp)) <= 48 * 3600 * 1000000::BIGINT
)
