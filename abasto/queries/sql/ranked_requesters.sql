-- For each spelling, the known requesters from the best match down.
-- uses: requester_scores
SELECT requester, user_id, score,
    row_number() OVER (PARTITION BY requester ORDER BY score DESC, list_pos) AS place
FROM requester_scores JOIN requester_master USING (user_id)
