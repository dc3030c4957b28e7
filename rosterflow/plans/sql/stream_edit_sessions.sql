-- The updates of an account, split wherever more than 30 minutes pass.
WITH marked AS (
    SELECT id, msg_ts, msg_ts > lag(msg_ts) OVER (PARTITION BY id ORDER BY msg_ts) + INTERVAL 30 MINUTES AS after_gap
    FROM account_updates
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY msg_ts) AS session_no FROM marked
)
SELECT id, min(msg_ts) AS session_start, max(msg_ts) AS session_end, count(*) AS messages
FROM numbered
GROUP BY id, session_no
