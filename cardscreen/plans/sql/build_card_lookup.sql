-- The lookup table after a rebuild of the profiles.
-- uses: card_limits
SELECT *, '' AS transaction_dt FROM card_limits
UNION ALL SELECT * FROM card_lookup ANTI JOIN card_limits USING (card_id)
