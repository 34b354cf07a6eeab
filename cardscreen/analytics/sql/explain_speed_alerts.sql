-- Each speed verdict with the genuine transaction that it was judged against.
-- uses: history_verdicts
SELECT b.seq, b.card_id, a.seq AS anchor_seq, a.place AS from_postcode, b.place AS to_postcode,
       111.18957696 * degrees(2 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS km,
       date_diff('second', a.txn_ts, b.txn_ts) / 3600 AS hours,
       if(hours > 0, km / hours, 'inf'::DOUBLE) AS speed_kmh,
       CASE WHEN hours < 0 THEN 'late' WHEN hours = 0 THEN 'same_time' ELSE 'travel' END AS kind
FROM (FROM history_verdicts WHERE reason = 'too_fast') b
ASOF JOIN (FROM history_verdicts WHERE outcome = 'genuine') a ON a.card_id = b.card_id AND b.seq > a.seq
