-- Every decoded message with its delay and route.
-- uses: typed_messages
SELECT *, date_diff('second', txn_ts, date_trunc('second', arrived_at)) AS delay_seconds,
       CASE WHEN card_id IS NULL THEN 'no_card' WHEN txn_ts IS NULL THEN 'bad_time'
            WHEN delay_seconds < -300 THEN 'early' WHEN delay_seconds > 86400 THEN 'late' ELSE 'timely' END AS route
FROM typed_messages
