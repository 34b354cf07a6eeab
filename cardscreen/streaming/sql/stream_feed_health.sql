-- Each topic partition's hourly figures.
-- uses: routed_messages
SELECT topic_partition, date_trunc('hour', arrived_at) AS hour_start, count(*) AS messages,
       coalesce(sum(n_bytes), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (route IN ('no_card', 'bad_time')) AS unusable,
       count(*) FILTER (route IN ('early', 'late')) AS untimely,
       max(delay_seconds) FILTER (route = 'timely') AS max_delay_seconds, max(seq) AS last_seq
FROM routed_messages GROUP BY ALL
