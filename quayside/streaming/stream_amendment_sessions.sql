WITH paused AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY id ORDER BY sent_at)
                        + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT message_id, id, sent_at FROM declaration_feed)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY id ORDER BY sent_at) AS session_no
    FROM paused
)
SELECT id, min(sent_at) AS first_sent, max(sent_at) AS last_sent, count(*) AS n_messages
FROM numbered
GROUP BY id, session_no
HAVING n_messages >= 3
