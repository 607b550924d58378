WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 75 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT target, origin FROM reached JOIN links ON source = doc_id WHERE origin < target
)
SELECT doc_id, n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
