-- Impossible trips between different cards of one member.
-- uses: located_history
WITH stops AS (
    SELECT seq, card_id, c.member_id, txn_ts, lat, lon,
           row_number() OVER (PARTITION BY c.member_id ORDER BY txn_ts, seq) AS n
    FROM located_history JOIN card_member c USING (card_id) WHERE located AND c.member_id IS NOT NULL
), paired AS (
    SELECT b.*, max(a.n) AS other FROM stops b
    JOIN stops a ON a.member_id = b.member_id AND a.card_id <> b.card_id AND a.n < b.n GROUP BY ALL
)
SELECT b.seq, b.member_id, b.card_id, a.seq AS other_seq, a.card_id AS other_card_id,
       111.18957696 * degrees(2 * asin(least(1, sqrt(
        pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))) AS km,
       date_diff('second', a.txn_ts, b.txn_ts) / 3600 AS hours
FROM paired b JOIN stops a ON a.member_id = b.member_id AND a.n = b.other
WHERE km > 500 * hours
