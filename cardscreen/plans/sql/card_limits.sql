-- Each card's score and limit, from its registered owner.
SELECT card_id, score AS credit_score, ucl, postcode FROM card_member JOIN member_score USING (member_id)
