-- The cards that fraud connects through shared terminals.
-- uses: clean_history
WITH RECURSIVE links AS (
    SELECT card_id, pos_id, count(*) AS frauds
    FROM clean_history WHERE label = 'fraud' AND pos_id IS NOT NULL GROUP BY ALL
), neighbours AS (
    SELECT DISTINCT a.card_id, b.card_id AS other FROM links a JOIN links b USING (pos_id)
), reached(origin, card_id) AS (
    SELECT card_id, card_id FROM neighbours GROUP BY card_id HAVING card_id = min(other)
    UNION SELECT origin, other FROM reached JOIN neighbours USING (card_id) WHERE other > origin
), members AS (
    SELECT card_id, min(origin) AS ring_id FROM reached GROUP BY card_id
)
SELECT * FROM members JOIN (
    SELECT ring_id, count(DISTINCT card_id) AS ring_cards, count(DISTINCT pos_id) AS ring_terminals,
           sum(frauds)::BIGINT AS ring_frauds
    FROM members JOIN links USING (card_id) GROUP BY ring_id
) USING (ring_id)
