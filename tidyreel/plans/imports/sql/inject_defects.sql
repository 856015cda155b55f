SELECT
    id AS source_staging_id,
    CASE 0 WHEN id % 17 THEN '  ' || upper(first_name) || '  ' WHEN id % 23 THEN lower(first_name)
        ELSE first_name END AS first_name,
    CASE 0 WHEN (id + 5) % 17 THEN '  ' || upper(last_name) || '  '
        WHEN (id + 5) % 23 THEN lower(last_name) ELSE last_name END AS last_name,
    CASE 0 WHEN id % 31 THEN NULL WHEN id % 37 THEN replace(email, '@', '[at]')
        WHEN id % 41 THEN upper(email) WHEN id % 53 THEN split_part(email, '@', 1) || '@'
        ELSE email END AS email,
    CASE 0 WHEN id % 29 THEN NULL WHEN id % 43 THEN 'abc-phone'
        WHEN id % 5 THEN format('+90 {} {} {}', phone[4:6], phone[7:9], phone[10:])
        WHEN id % 7 THEN format('0{}-{}-{}', phone[4:6], phone[7:9], phone[10:])
        WHEN id % 11 THEN format('({}) {}-{}', phone[4:6], phone[7:9], phone[10:])
        ELSE phone[4:] END AS phone,
    CASE 0 WHEN id % 67 THEN '-4' WHEN id % 71 THEN '156' WHEN id % 83 THEN 'yas'
        ELSE age::text END AS age,
    CASE 0 WHEN id % 19 THEN NULL WHEN id % 13 THEN upper(city)
        WHEN id % 17 THEN '  ' || lower(city) || ' ' ELSE city END AS city,
    CASE 0 WHEN id % 9 THEN 'Turkey' ELSE country_code END AS country_code,
    CASE 0 WHEN id % 47 THEN strftime(order_date, '%d/%m/%Y')
        WHEN id % 59 THEN strftime(order_date, '%d.%m.%Y') WHEN id % 89 THEN '2026/31/05'
        ELSE order_date::text END AS order_date,
    product_id::text AS product_id,
    CASE 0 WHEN id % 97 THEN '0' ELSE quantity::text END AS quantity,
    CASE 0 WHEN id % 79 THEN '-12.00' ELSE unit_price::text END AS unit_price
FROM (SELECT staging_id AS id, * FROM ${accepted_orders})
