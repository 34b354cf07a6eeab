-- The trip between each card's consecutive transactions.
-- uses: located_history
SELECT b.seq, b.card_id, b.prev_seq,
       CASE WHEN a.located AND b.located THEN 111.18957696 * degrees(2 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) END AS km,
       date_diff('second', a.txn_ts, b.txn_ts) / 3600 AS hours,
       CASE WHEN km IS NOT NULL THEN if(hours > 0, km / hours, 'inf'::DOUBLE) END AS speed_kmh,
       coalesce(speed_kmh > 500, false) AS too_fast
FROM (SELECT *, lag(seq) OVER (PARTITION BY card_id ORDER BY seq) AS prev_seq FROM located_history) b
JOIN located_history a ON a.seq = b.prev_seq
