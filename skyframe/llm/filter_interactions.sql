-- What five filters keep, remove and lose at each step of each of their orders, per source.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part,
           concat(
               if(len(words) < 50, 'A', ''),
               if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
               if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), orders AS (
    SELECT array_to_string(letters, '') AS filter_order, unnest(range(1, 6))::INTEGER AS step
    FROM (SELECT ['ABCDE'[n // unit % 5 + 1] FOR unit IN [625, 125, 25, 5, 1]] AS letters FROM range(3125) t(n))
    WHERE list_unique(letters) = 5
), outcomes AS (
    SELECT *, filter_order[step] AS letter, contains(failed, letter) AS fails,
           translate(failed, left(filter_order, step - 1), '') != failed AS gone
    FROM (SELECT *, count(*) AS n FROM verdicts GROUP BY ALL), orders
)
SELECT part, filter_order, step,
       sum(if(NOT gone AND NOT fails, n, 0))::BIGINT AS kept,
       sum(if(NOT gone AND fails, n, 0))::BIGINT AS removed,
       sum(if(gone AND fails, n, 0))::BIGINT AS redundant,
       sum(if(failed = letter, n, 0))::BIGINT AS unique_fails,
       sum(if(NOT gone AND fails AND good, n, 0))::BIGINT AS good_lost,
       sum(if(NOT gone AND fails AND toxic, n, 0))::BIGINT AS toxic_lost,
       sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM outcomes
GROUP BY part, filter_order, step, letter
