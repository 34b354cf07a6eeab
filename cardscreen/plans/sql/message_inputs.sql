-- Every message with all that the rules look at.
-- uses: typed_messages, starting_positions, postcode_directory
SELECT m.*, credit_score, ucl, lat, lon, start_ts, start_lat, start_lon
FROM typed_messages m LEFT JOIN starting_positions USING (card_id) LEFT JOIN postcode_directory d ON d.postcode = place
