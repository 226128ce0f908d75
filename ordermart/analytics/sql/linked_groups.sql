-- The least member that each member of the rows called held(member, link) can reach.
WITH RECURSIVE reached(member, other) AS (
    SELECT member, member FROM held
    UNION
    SELECT r.member, b.member
    FROM reached r JOIN held a ON a.member = r.other JOIN held b ON b.link = a.link
)
SELECT member, min(other) AS group_id FROM reached GROUP BY member
