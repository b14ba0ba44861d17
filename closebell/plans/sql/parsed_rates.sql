SELECT src_seq, data, valor, 'CDI' AS ticker,
       CASE WHEN regexp_full_match(trim(data, ' '), '\d{1,2}/\d{1,2}/\d{4}')
            THEN try_strptime(trim(data, ' '), '%d/%m/%Y')::DATE END AS date,
       CASE WHEN isfinite(try_cast(valor AS DOUBLE)) THEN try_cast(valor AS DOUBLE) / 100 END AS daily_variation
FROM rates_raw
