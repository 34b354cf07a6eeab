-- Every history row with all that the rules look at.
-- uses: typed_history, card_limits, postcode_directory
SELECT h.*, credit_score, ucl, lat, lon,
       NULL::TIMESTAMP AS start_ts, NULL::DOUBLE AS start_lat, NULL::DOUBLE AS start_lon
FROM typed_history h LEFT JOIN card_limits USING (card_id) LEFT JOIN postcode_directory d ON d.postcode = place
