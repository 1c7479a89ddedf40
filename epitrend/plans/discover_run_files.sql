-- Metadata documents created inside the default creation-time window.
SELECT path, job_id, task_id, created_at
FROM run_metadata
WHERE path LIKE '%metadata.json'
  AND created_at BETWEEN TIMESTAMP '2025-01-29 00:00:00' AND TIMESTAMP '2025-01-31 00:00:00'
