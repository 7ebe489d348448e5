SELECT * EXCLUDE (shard_id),
    (status >= 500)::INTEGER AS is_error,
    (status BETWEEN 400 AND 499)::INTEGER AS is_client_error
FROM line_requests
