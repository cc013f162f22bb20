-- uses: listed_cards
WITH usable AS (
    SELECT
        *,
        [pace, shooting, passing, dribbling, defending, physicality, rating] AS digits
    FROM listed_cards
    QUALIFY max(list_max([
        len(number) FOR number IN digits || if(dataset = 'stats', [weak_foot, skills], [])
    ])) OVER (PARTITION BY dataset, capture_id) <= 9
),
newest AS (
    SELECT
        *, try_cast(digits AS INT[]) AS numbers,
        name || '-' || array_to_string(try_cast(digits AS INT[]), '-') AS p_oid
    FROM usable
    QUALIFY row_number() OVER (
        PARTITION BY dataset, p_oid ORDER BY dttm_price DESC, capture_id DESC, card_no DESC
    ) = 1
),
type_rows AS (
    SELECT p_oid, true AS is_new, name, numbers, nullif(player_type, '') AS card_type
    FROM newest
    WHERE dataset = 'types'
    UNION ALL
    SELECT
        p_oid, false, card_name,
        [pace, shooting, passing, dribbling, defending, physicality, rating], card_type
    FROM card_types
),
stat_rows AS (
    SELECT
        p_oid, true AS is_new, name, numbers, position AS card_position, strong_foot,
        try_cast(weak_foot AS INT) AS weak_foot, try_cast(skills AS INT) AS skills
    FROM newest
    WHERE dataset = 'stats'
    UNION ALL
    SELECT
        p_oid, false, card_name,
        [pace, shooting, passing, dribbling, defending, physicality, rating],
        card_position, strong_foot, weak_foot, skills
    FROM card_stats
),
types AS (
    SELECT
        p_oid, arg_max_null(card_type, is_new) AS card_type,
        CASE
            WHEN bool_and(is_new) THEN 'added'
            WHEN count(DISTINCT (name, numbers, card_type)) = 1 THEN 'same'
            ELSE 'changed'
        END AS type_change
    FROM type_rows
    GROUP BY p_oid
),
stats AS (
    SELECT
        p_oid, arg_max_null(COLUMNS('card_position|_foot|skills'), is_new),
        CASE
            WHEN bool_and(is_new) THEN 'added'
            WHEN count(DISTINCT (name, numbers, card_position, strong_foot, weak_foot, skills)) = 1
                THEN 'same'
            ELSE 'changed'
        END AS stats_change
    FROM stat_rows
    GROUP BY p_oid
)
SELECT p_oid, card_type, card_position, strong_foot, weak_foot, skills, type_change, stats_change
FROM types
FULL JOIN stats USING (p_oid)
