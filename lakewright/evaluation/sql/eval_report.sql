-- Cases, mean score and pass rate per task and overall.
SELECT task_id, count(score) AS scored_cases, count(*) - count(score) AS error_cases,
       coalesce(avg(score), 0) AS avg_score, coalesce(avg((score >= 7)::INT * 100), 0) AS pass_rate
FROM ${stored_scores}
GROUP BY ROLLUP (task_id)
