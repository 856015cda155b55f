WITH orders AS ${judged_orders}, accepted AS (
    SELECT * FROM orders WHERE reject_reason IS NULL
), metrics (stage, metric_name, counted) AS (
    VALUES
        ('before', 'row_count', (SELECT count(*) FROM orders)),
        ('before', 'invalid_email_count', (SELECT count(*) - count(email) FROM orders)),
        ('before', 'duplicate_count', (SELECT count(nullif(rn, 1)) FROM orders)),
        ('after', 'row_count', (SELECT count(*) FROM accepted)),
        ('after', 'invalid_email_count', (SELECT count(*) - count(email) FROM accepted)),
        ('after', 'duplicate_count', (SELECT count(*) - count(DISTINCT [email, phone]) FROM accepted)),
        ('after', 'rejected_count', (SELECT count(reject_reason) FROM orders))
)
SELECT
    'customer_etl_run' AS run_name, stage, metric_name, counted::decimal(18, 4) AS metric_value,
    'count' AS metric_unit, TIMESTAMP '2026-07-01' AS measured_at
FROM metrics
ORDER BY metric_name, stage
