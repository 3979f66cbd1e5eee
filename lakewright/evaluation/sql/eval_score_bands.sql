-- The band of each score.
SELECT case_id, score,
       CASE WHEN score >= 8 THEN 'high' WHEN score <= 5 THEN 'low' WHEN score IS NOT NULL THEN 'medium' END AS band,
       score >= 7 AS passed
FROM ${stored_scores}
