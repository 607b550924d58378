-- uses: image_scores
SELECT variable, count(*) AS n_images, count(*) FILTER (fails) AS n_failing, n_failing / n_images AS failing_share
FROM image_scores
GROUP BY variable
