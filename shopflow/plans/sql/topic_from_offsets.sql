-- Stored log messages from the default per-partition starting offsets; left-out partitions give nothing.
SELECT msg_offset, msg_partition, arrival_time, value FROM app_log WHERE ${TOPIC_START_CONDITION}
