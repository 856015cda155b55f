-- Every staged row, cleaned, with its rank within its contact and any reason to reject it.
SELECT
    *,
    row_number() OVER (PARTITION BY email, phone ORDER BY order_date DESC, staging_id DESC) AS rn,
    coalesce(
        if(first_name || last_name IS NULL, 'Eksik ad veya soyad', NULL),
        if(email IS NULL, 'Gecersiz veya eksik e-posta', NULL),
        if(phone IS NULL, 'Gecersiz veya eksik telefon', NULL),
        if(age IS NULL, 'Gecersiz yas', NULL),
        if(order_date IS NULL, 'Gecersiz tarih', NULL),
        if(product_id IS NULL, 'Gecersiz urun', NULL),
        if(quantity IS NULL, 'Gecersiz miktar', NULL),
        if(unit_price IS NULL, 'Gecersiz fiyat', NULL)
    ) AS invalid_reason,
    coalesce(invalid_reason, if(rn > 1, 'Duplicate kayit', NULL)) AS reject_reason
FROM ${clean_contact_fields}
JOIN ${type_order_fields} USING (staging_id)
JOIN ${standardize_cities} USING (staging_id)
JOIN staging_customers USING (staging_id)
