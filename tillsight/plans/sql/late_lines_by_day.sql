WITH l AS (
    SELECT timezone('UTC', d_utc) AS inst, exported_at,
           epoch_us(exported_at) - epoch_us(timezone('UTC', d_utc)) AS delay_us
    FROM utc WHERE d_utc IS NOT NULL
)
SELECT CAST(timezone('{ZONE}', inst) AS DATE) AS sale_date, count(*) AS lines,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_1d,
       count(*) FILTER (WHERE delay_us > 604800000000) AS late_7d,
       CAST(max(delay_us) AS DOUBLE) / 3.6e9 AS max_delay_hours
FROM l GROUP BY 1
