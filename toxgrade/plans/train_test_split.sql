-- Hash split of distinct ids: md5('42:' || id), first 8 hex digits, modulo 100.
SELECT id, CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) AS bucket, CASE WHEN CAST(CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS BIGINT) % 100 AS INTEGER) < 80 THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT id FROM comment_corpus)
