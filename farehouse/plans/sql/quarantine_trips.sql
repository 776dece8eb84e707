-- The trips that break at least one rule.
SELECT * EXCLUDE (origin, revision, received_at, seconds)
FROM judged_reports
WHERE origin = 'history' AND len(failed_rules) > 0
