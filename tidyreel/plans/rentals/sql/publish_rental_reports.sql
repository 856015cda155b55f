SELECT
    'sales_by_store' AS report_name,
    count(*) AS row_count,
    sum(total_sales)::decimal(18, 2) AS total_sales
FROM ${sales_by_store}
UNION ALL
SELECT 'sales_by_film_category', count(*), sum(total_sales)::decimal(18, 2)
FROM ${sales_by_film_category}
UNION ALL SELECT 'actor_info', count(*), NULL FROM ${actor_info}
UNION ALL SELECT 'customer_list', count(*), NULL FROM ${customer_list}
UNION ALL SELECT 'film_list', count(*), NULL FROM ${film_list}
UNION ALL SELECT 'nicer_but_slower_film_list', count(*), NULL FROM ${nicer_but_slower_film_list}
UNION ALL SELECT 'staff_list', count(*), NULL FROM ${staff_list}
