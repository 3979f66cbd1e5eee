-- The score of each grader reply that is a JSON object with a numeric one.
SELECT case_id, task_id,
       CASE WHEN json_type(reply, '$.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(reply ->> '$.score' AS DOUBLE) END AS score
FROM (SELECT *, if(json_valid(grader_reply), grader_reply, NULL) AS reply FROM eval_cases)
