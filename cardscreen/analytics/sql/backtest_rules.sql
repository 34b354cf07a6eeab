-- Each rule's confusion matrix against the recorded labels.
-- uses: history_verdicts
SELECT rule_name,
       count(*) FILTER (flagged AND label = 'fraud') AS true_pos,
       count(*) FILTER (flagged AND label = 'genuine') AS false_pos,
       count(*) FILTER (NOT flagged AND label = 'fraud') AS false_neg,
       count(*) FILTER (NOT flagged AND label = 'genuine') AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM (SELECT rule_name, label, outcome = 'fraud' AND rule_name IN ('any', reason) AS flagged
      FROM unnest(['over_limit', 'low_score', 'too_fast', 'any']) t(rule_name)
      LEFT JOIN history_verdicts ON outcome <> 'rejected')
GROUP BY rule_name
