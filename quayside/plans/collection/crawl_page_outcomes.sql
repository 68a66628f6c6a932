SELECT page_id, run_id, seq, block_seq,
       CASE WHEN seq > block_seq THEN 'DISCARDED'
            WHEN seq = block_seq THEN 'BLOCKED'
            WHEN http_status IS NULL THEN 'UNREACHABLE'
            WHEN http_status = 200 THEN 'USED'
            ELSE 'SKIPPED' END AS outcome
FROM (SELECT *, min(seq) FILTER (http_status IN (403, 429)) OVER (PARTITION BY run_id) AS block_seq
      FROM listing_pages)
