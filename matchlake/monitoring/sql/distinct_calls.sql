SELECT DISTINCT *,
       coalesce(nullif(array_to_string(regexp_extract_all(path, '[^/]+')[:3], '.'), ''), 'unknown')
           AS method_key
FROM api_calls
