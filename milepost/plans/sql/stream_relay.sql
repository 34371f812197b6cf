SELECT message_id, shard_id, client_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
       hex(payload) AS payload_hex
FROM reading_messages
