-- uses: valued_orders critical_codes
SELECT material, spend_usd,
    row_number() OVER by_spend AS spend_rank,
    sum(spend_usd) OVER by_spend AS running_usd,
    CASE
        WHEN running_usd - spend_usd < 0.80 * sum(spend_usd) OVER () THEN 'A'
        WHEN running_usd - spend_usd < 0.95 * sum(spend_usd) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class,
    material IN (FROM critical_codes) AS is_critical
FROM (SELECT material, sum(spend_usd) AS spend_usd FROM valued_orders GROUP BY material)
WHERE material IS NOT NULL AND spend_usd > 0
WINDOW by_spend AS (ORDER BY spend_usd DESC, material)
