WITH trips AS (
    SELECT *, min(week_start) OVER (PARTITION BY customer_phone_number) AS cohort_week
    FROM ${customer_orders}
    WHERE completed
),
counts AS (
    SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS weeks_since,
           count(DISTINCT customer_phone_number) AS active_customers
    FROM trips
    GROUP BY ALL
)
SELECT *, first(active_customers) OVER (PARTITION BY cohort_week ORDER BY weeks_since) AS cohort_size,
       active_customers / cohort_size AS retention
FROM counts
