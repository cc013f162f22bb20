-- Each language's 2,000 most cohesive phrases of two or three words, from counting all phrases.
WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        regexp_extract_all(
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[.,;:!?\x0A-\x0D]'
            )),
            '[^\x20\x09]+'
        ) AS words
    FROM documents
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS words
        FROM pieces, range(1, 4) AS lengths(k)
    )
    GROUP BY ALL
    HAVING f >= 10
),
cuts AS (
    SELECT
        whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
),
inside AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM counts WHERE len(words) = 3
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts
    ANTI JOIN inside ON inside.lang = cuts.lang AND inside.words = cuts.words AND 100 * f >= 50 * a
)
JOIN totals USING (lang)
QUALIFY rank <= 2000
