WITH measured AS (
  UNPIVOT (SELECT * EXCLUDE (sample_id) FROM biopsies WHERE diagnosis IN ('B', 'M'))
  ON COLUMNS(* EXCLUDE (diagnosis)) INTO NAME feature VALUE threshold
), counted AS (
  SELECT feature, threshold,
    count(*) FILTER (diagnosis = 'M') AS sick, count(*) FILTER (diagnosis = 'B') AS well
  FROM measured WHERE isfinite(threshold) GROUP BY feature, threshold
), curve AS (
  SELECT *, sum(sick) OVER upward AS caught, sum(well) OVER upward AS alarmed,
    sum(sick) OVER whole AS all_sick, sum(well) OVER whole AS all_well
  FROM counted
  WINDOW whole AS (PARTITION BY feature), upward AS (PARTITION BY feature ORDER BY threshold DESC)
), scores AS (
  SELECT feature,
    sum(well * (caught - sick / 2)) / max(all_sick * all_well) AS auc,
    sum(sick * caught / (caught + alarmed)) / max(all_sick) AS average_precision,
    first([threshold, caught / all_sick, 1 - alarmed / all_well]
      ORDER BY caught * all_well - alarmed * all_sick DESC, threshold DESC) AS best
  FROM curve WHERE all_sick > 0 AND all_well > 0 GROUP BY feature
)
SELECT feature, n, auc, average_precision,
  best[1] AS threshold, best[2] AS sensitivity, best[3] AS specificity
FROM (SELECT feature, sum(sick + well)::BIGINT AS n FROM counted GROUP BY feature)
LEFT JOIN scores USING (feature)
