WITH RECURSIVE links AS (
    SELECT a.p_oid, b.p_oid AS neighbour
    FROM card_stats AS a
    JOIN card_stats AS b USING (card_name)
    WHERE abs(a.pace - b.pace) <= 3
        AND abs(a.shooting - b.shooting) <= 3
        AND abs(a.passing - b.passing) <= 3
        AND abs(a.dribbling - b.dribbling) <= 3
        AND abs(a.defending - b.defending) <= 3
        AND abs(a.physicality - b.physicality) <= 3
),
reached AS (
    SELECT p_oid, p_oid AS kin FROM card_stats
    UNION
    SELECT reached.p_oid, neighbour FROM reached JOIN links ON links.p_oid = kin
)
SELECT p_oid, min(kin) AS family_id, count(*) AS family_size FROM reached GROUP BY ALL
