-- Files that arrived after a newer release of the same dataset.
WITH f AS (SELECT DISTINCT file_id, dataset, released_at, received_at FROM stat_files)
SELECT a.file_id, a.dataset, a.released_at, a.received_at,
       arg_max(b.file_id, (b.released_at, b.file_id)) AS newer_file_id
FROM f a JOIN f b ON a.dataset = b.dataset AND b.received_at < a.received_at
 AND (b.released_at > a.released_at OR (b.released_at = a.released_at AND b.file_id > a.file_id))
GROUP BY a.file_id, a.dataset, a.released_at, a.received_at
