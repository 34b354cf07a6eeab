-- The four keyed tables of a store in which only the lookup table existed.
SELECT * FROM (VALUES ('card_transactions', 'card_id', true, 0), ('card_member', 'card_id', true, 0),
                      ('member_score', 'member_id', true, 0)) t(table_name, key_column, created, row_count)
UNION ALL SELECT 'card_lookup', 'card_id', false, count(*) FROM card_lookup
