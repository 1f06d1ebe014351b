-- The requests that get as far as an attempt, with their job and how the attempt ends.
SELECT request_id, coalesce(job_id, corpus_id) AS job_id, corpus_id,
       if(corpus_id IN (SELECT corpus_id FROM games), 'succeeded', 'failed') AS status
FROM analysis_requests WHERE corpus_id IS NOT NULL
