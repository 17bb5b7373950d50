WITH classified AS (
    SELECT *, status_code = 429 OR status_code >= 500 OR (
        status_code = 200 AND NOT contains(coalesce(content_type, ''), 'application/json')
    ) AS retryable
    FROM distinct_calls
)
SELECT request_id, count(*) OVER request AS attempts, status_code AS last_status,
       CASE WHEN status_code IS NULL THEN 'no_response'
            WHEN status_code IN (401, 403) THEN 'auth_failure'
            WHEN NOT retryable THEN 'returned'
            WHEN attempt >= 5 THEN 'exhausted' ELSE 'abandoned' END AS outcome,
       sum(CASE WHEN status_code = 429
                THEN coalesce(try_cast(regexp_extract(retry_after, '^[-+ .0-9]+$') AS DOUBLE), 1)
                WHEN retryable THEN least(pow(2, attempt - 1), 60) ELSE 0 END)
           OVER request AS backoff_seconds
FROM classified
WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (request ORDER BY attempt DESC, call_id DESC) = 1
