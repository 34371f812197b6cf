SELECT client_id, count(*) AS n_received, count(*) >= 10 AS complete,
       make_timestamp(list(epoch_us(arrived_at) ORDER BY arrived_at)[10]) AS completed_at
FROM reading_messages
GROUP BY client_id
