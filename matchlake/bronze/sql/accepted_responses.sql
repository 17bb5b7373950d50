SELECT DISTINCT *
FROM api_responses
WHERE status_code < 500 AND status_code NOT IN (401, 403, 429) AND json_valid(body)
  AND (status_code <> 200 OR contains(content_type, 'application/json'))
