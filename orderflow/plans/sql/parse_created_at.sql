SELECT msg_partition, msg_offset, sent_as, created_at FROM $parsed
