-- uses: corrections
SELECT requester, c.user_id AS requester_corrected, c.score, r.user_id AS runner_up,
    r.score AS runner_up_score
FROM corrections c JOIN ranked_requesters r USING (requester)
WHERE place = 2 AND c.score - r.score < 5 AND requester <> c.user_id
