-- The card register after its updates.
SELECT card_id, member_id, postcode, make_timestamp(epoch_us(joined_at)) AS joined_at, issued_on, card_tier, remarks
FROM (FROM card_member UNION ALL BY NAME FROM member_updates)
WHERE card_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY seq IS NULL, seq DESC) = 1
