-- Each language's 2,000 phrases of two or three words that hold together best at their weakest cut.
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
        FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces))
    GROUP BY ALL HAVING f >= 10
), cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts
), weakest AS (
    SELECT c.lang, c.words, a, head.f AS l, tail.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, f FROM counts WHERE len(words) = 3
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), free AS (
    SELECT w.*, array_to_string(w.words, ' ') AS phrase
    FROM weakest w ANTI JOIN inside i ON i.lang = w.lang AND i.words = w.words AND 100 * i.f >= 50 * w.a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM free JOIN totals USING (lang)
QUALIFY rank <= 2000
