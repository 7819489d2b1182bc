-- Each document's size and its source's target, resharing the excess until no source is above.
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), shares AS (
    SELECT 0 AS pass, *, sum(source_size) OVER () * weight / sum(weight) OVER () AS target
    FROM sources
    UNION ALL
    SELECT pass + 1, source, source_size, weight,
           CASE WHEN is_full THEN 3 * source_size
                ELSE sum(source_size * if(is_full, -2, 1)) OVER () * weight
                     / sum(if(is_full, 0, weight)) OVER () END
    FROM (SELECT *, target >= 3 * source_size AS is_full FROM shares)
    QUALIFY bool_or(target > 3 * source_size) OVER ()
)
SELECT doc_id, size, source_size, target
FROM sized JOIN shares ON sized.source IS NOT DISTINCT FROM shares.source
WHERE pass = (SELECT max(pass) FROM shares)
