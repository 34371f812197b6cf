SELECT client_id, heard AS silent_from,
       lead(heard) OVER (PARTITION BY client_id ORDER BY heard) AS resumed_at
FROM (
    SELECT DISTINCT client_id, make_timestamp(epoch_us(arrived_at)) AS heard FROM reading_messages
)
QUALIFY coalesce(resumed_at, max(heard) OVER ()) > heard + INTERVAL 6 HOUR
