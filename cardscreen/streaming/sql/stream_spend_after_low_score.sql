-- Each score below 200 with its member's messages of the next 24 hours.
-- uses: typed_messages
SELECT u.seq AS update_seq, m.seq AS message_seq, member_id, score, card_id, amount
FROM (SELECT DISTINCT * FROM score_updates WHERE score < 200) u JOIN typed_messages m USING (member_id)
WHERE card_id IS NOT NULL AND epoch_us(arrived_at) - epoch_us(changed_at) BETWEEN 0 AND 86400000000 - 1
