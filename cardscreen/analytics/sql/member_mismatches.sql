-- Cards used under a member id other than their owner's.
-- uses: clean_history
SELECT card_id, h.member_id AS claimed_member_id, c.member_id AS owner_id,
       EXISTS (FROM card_member o WHERE o.member_id = h.member_id) AS claimed_is_registered,
       count(*) AS txns, count(*) FILTER (label = 'fraud') AS frauds, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts
FROM clean_history h JOIN card_member c USING (card_id)
WHERE h.member_id <> c.member_id
GROUP BY card_id, h.member_id, c.member_id
