SELECT DISTINCT ticket_id,
       CASE
           WHEN requester_hash IS NULL THEN 'missing'
           WHEN length(requester_hash) <> 64 THEN 'length'
           ELSE 'characters'
       END AS reason
FROM support_tickets
WHERE requester_hash IS NULL OR NOT regexp_full_match(requester_hash, '[0-9a-f]{64}')
