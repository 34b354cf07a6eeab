-- Cards without recorded fraud that were used at a common point of purchase while its victims were.
-- uses: clean_history, common_points_of_purchase
SELECT card_id, any_value(owner.member_id) AS member_id, count(*) AS exposures, count(DISTINCT pos_id) AS terminals,
       max(txn_ts) AS last_exposed_ts, first(pos_id ORDER BY victim_share DESC, pos_id) AS worst_pos_id,
       max(victim_share) AS victim_share
FROM clean_history JOIN common_points_of_purchase USING (pos_id) LEFT JOIN card_member owner USING (card_id)
WHERE txn_ts BETWEEN first_visit_ts AND last_visit_ts
  AND card_id NOT IN (SELECT card_id FROM clean_history WHERE label = 'fraud')
GROUP BY card_id
