-- The known requester that each spelling is corrected to, where there is one.
-- uses: ranked_requesters
SELECT requester, user_id, score FROM ranked_requesters WHERE place = 1 AND score > 80
