WITH records AS (
    SELECT *, finished_at_ms = max(finished_at_ms) OVER (PARTITION BY job_id, corpus_id) AS is_last
    FROM (SELECT DISTINCT * FROM job_runs WHERE job_type = 'analysis')
), histories AS (
    SELECT job_id, corpus_id, count(*) AS attempts, bool_and(status = 'succeeded') FILTER (is_last) AS done
    FROM records GROUP BY ALL
)
SELECT request_id, job_id, coalesce(attempts, 0) AS earlier_attempts, done IS NOT TRUE AS rerun,
       if(done, 'succeeded', status) AS status, if(done, 0, coalesce(published, 0)) AS documents
FROM analysis_attempts
LEFT JOIN histories USING (job_id, corpus_id)
LEFT JOIN (SELECT request_id, sum(documents)::BIGINT AS published FROM analysis_run GROUP BY ALL) USING (request_id)
