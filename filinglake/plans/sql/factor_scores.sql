-- uses: financial_ratios, annual_growth
WITH factors AS (
    UNPIVOT (SELECT * FROM financial_ratios JOIN annual_growth USING (cik, fiscal_year))
    ON return_on_assets, leverage, accruals, asset_growth INTO NAME factor VALUE raw_value
), limited AS (
    SELECT *, least(greatest(raw_value, quantile_cont(raw_value, 0.01) OVER (PARTITION BY fiscal_year, factor)),
                    quantile_cont(raw_value, 0.99) OVER (PARTITION BY fiscal_year, factor)) AS clipped
    FROM factors
)
SELECT cik, fiscal_year, factor, raw_value,
       IF(min(clipped) OVER market < max(clipped) OVER market,
          (clipped - avg(clipped) OVER market) / stddev_samp(clipped) OVER market, NULL) AS z_score,
       (1 + 10 * (rank() OVER (market ORDER BY raw_value) - 1) // count(*) OVER market)::INT AS decile
FROM limited WINDOW market AS (PARTITION BY fiscal_year, factor)
