SELECT
    city, age_group, customer_segment, count(*) AS customers,
    coalesce(sum(total_amount), 0)::decimal(24, 2) AS total_amount, avg(age) AS mean_age
FROM ${accepted_orders}
GROUP BY CUBE (city, age_group, customer_segment)
HAVING count(*) > 0
