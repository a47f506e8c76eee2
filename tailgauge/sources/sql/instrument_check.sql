SELECT currency_pair,
       CASE WHEN regexp_full_match(base_size, '[+-]?[0-9][0-9_]*([.][0-9]+)?')
            THEN try_cast(replace(base_size, '_', '') AS DOUBLE) END AS size_value,
       CASE WHEN size_value > 0 THEN 'ok'
            WHEN size_value <= 0 THEN 'not_positive'
            WHEN base_size != '' THEN 'not_a_number'
            ELSE 'missing' END AS status
FROM instruments
