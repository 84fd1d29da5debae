WITH olt_posts AS (
    SELECT *, if(json_type(reply, '$.fingerprint') = 'VARCHAR', reply ->> '$.fingerprint', NULL) AS offered,
           if(json_type(sent, '$.sshParameters.fingerprint') = 'VARCHAR', sent ->> '$.sshParameters.fingerprint', NULL)
               AS confirmed
    FROM calls WHERE method = 'POST' AND resource = 'olt'
)
SELECT c.call_id AS challenge_call_id, a.call_id AS answer_call_id, c.ref, c.offered AS fingerprint,
       c.sent_at AS challenged_at, a.status AS answer_status
FROM olt_posts c
LEFT JOIN olt_posts a ON a.run_id = c.run_id AND a.ref = c.ref AND a.confirmed = c.offered
    AND a.sent_at > c.sent_at AND a.sent_at <= c.sent_at + INTERVAL 10 MINUTES
WHERE c.offered IS NOT NULL
