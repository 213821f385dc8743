-- Parsed rating and rating count per distinct pair of texts.
SELECT rating AS rating_text, rating_count AS rating_count_text,
       CAST(NULLIF(regexp_extract(rating, '[1-5]'), '') AS INTEGER) AS rating,
       TRY_CAST(NULLIF(regexp_replace(rating_count, '[^0-9]', '', 'g'), '') AS BIGINT) AS rating_count,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM review_rows GROUP BY rating, rating_count
