-- Delivery callbacks per (topic, partition, outcome).
SELECT topic, partition, coalesce(error, 'delivered') AS outcome, count(*) AS reports,
       min("offset") AS first_offset, max("offset") AS last_offset,
       timezone('UTC', min(reported_at)) AS first_reported_at,
       timezone('UTC', max(reported_at)) AS last_reported_at
FROM delivery_reports
GROUP BY topic, partition, coalesce(error, 'delivered')
