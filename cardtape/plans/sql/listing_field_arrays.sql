WITH fetched AS (
    SELECT *, '">(?s:.*?)<div class="table-key-stats[^>]+">(\d+)</div>' AS stat
    FROM listing_pages
    WHERE html <> ''
)
SELECT
    capture_id,
    regexp_extract_all(html, '/25/player/\d+/([^">]+)">', 1) AS name,
    regexp_extract_all(
        html,
        '<td class="table-price no-wrap platform-ps-only">\s*'
        || '<div class="price bold  centered small-row align-center">'
        || '(\d+(?:\.\d+)?[kKmM]?)<img alt="Coin"',
        1
    ) AS price,
    regexp_extract_all(
        html, '<div class="player-rating-card-text font-standard bold">(\d+)</div>', 1
    ) AS rating,
    regexp_extract_all(html, '<td class="table-pace' || stat, 1) AS pace,
    regexp_extract_all(html, '<td class="table-shooting' || stat, 1) AS shooting,
    regexp_extract_all(html, '<td class="table-passing' || stat, 1) AS passing,
    regexp_extract_all(html, '<td class="table-dribbling' || stat, 1) AS dribbling,
    regexp_extract_all(html, '<td class="table-defending' || stat, 1) AS defending,
    regexp_extract_all(html, '<td class="table-physicality' || stat, 1) AS physicality,
    regexp_extract_all(html, '(?s)<div class="table-player-revision">(.*?)</div>', 1)
        AS player_type,
    regexp_extract_all(
        html,
        '<td class="table-foot"><img alt="Strong Foot" '
        || 'src="/design2/img/static/filters/foot-(left|right).svg"',
        1
    ) AS strong_foot,
    regexp_extract_all(html, '<td class="table-weak-foot">(\d+)<i', 1) AS weak_foot,
    regexp_extract_all(html, '<td class="table-skills">(\d+)<i', 1) AS skills,
    regexp_extract_all(html, '<td class="table-pos">\s*<div class="bold">([^<]+)</div>', 1)
        AS position
FROM fetched
