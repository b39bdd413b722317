SELECT *, (['EC', 'IT', 'TR', 'ES', 'CO', 'CH', 'NL', 'IN', 'BR'])[
           1 + CAST((CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8)) AS BIGINT) * 9) // 4294967296 AS BIGINT)
         ] AS iso_code
FROM customer_records
