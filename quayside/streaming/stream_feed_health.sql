-- uses: typed_filings
SELECT to_timestamp(900 * quarter) AS window_start,
       count(*) AS n_deliveries,
       count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (NOT valid) AS n_invalid,
       count(DISTINCT message_id) FILTER (received_at > sent_at + INTERVAL 10 MINUTE) AS n_late
FROM (SELECT f.*, floor(epoch(f.sent_at) / 900) - unnest([0, 1, 2, 3]) AS quarter
      FROM declaration_feed JOIN typed_filings AS f USING (message_id))
GROUP BY ALL
