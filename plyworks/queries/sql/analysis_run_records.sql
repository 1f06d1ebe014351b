SELECT request_id, job_id, corpus_id, 'analysis' AS job_type, status, status = 'failed' AS has_error, job_records
FROM analysis_attempts
JOIN (
    SELECT job_id, count(*) AS job_records
    FROM (SELECT job_id FROM job_runs UNION ALL SELECT job_id FROM analysis_attempts) GROUP BY ALL
) USING (job_id)
