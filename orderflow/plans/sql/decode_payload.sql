SELECT DISTINCT msg_partition, msg_offset, msg_time, TRY(decode(payload)) AS text FROM order_messages
