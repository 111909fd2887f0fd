-- Each raw profit-and-loss row with everything that the cleaning rules read from it.
WITH stripped AS (
    SELECT *, regexp_replace(revenue, '[$,M]', '', 'g') AS dollars,
           regexp_replace(upper(revenue), 'USD|JPY|SGD|EUR|[$¥€, ]', '', 'g') AS bare,
           lower(regexp_replace(business_segment, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM pnl_raw
)
SELECT * EXCLUDE (dollars, bare, form),
       CASE WHEN regexp_full_match(dollars, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
             AND isfinite(try_cast(dollars AS DOUBLE))
            THEN try_cast(dollars AS DOUBLE) * if(contains(revenue, 'M'), 1e6, 1) END AS revenue_amount,
       CASE WHEN regexp_full_match(bare, '-?\d+(\.\d+)?M?') THEN try_cast(
            round(try_cast(rtrim(bare, 'M') AS DECIMAL(30, 11)) * if(bare LIKE '%M', 1000000, 1), 2)
            AS DECIMAL(20, 2)) END AS amount,
       CASE WHEN amount IS NOT NULL THEN coalesce(
            nullif(regexp_extract(upper(revenue), 'USD|JPY|SGD|EUR'), ''),
            CASE regexp_extract(revenue, '[$¥€]') WHEN '$' THEN 'USD' WHEN '¥' THEN 'JPY' WHEN '€' THEN 'EUR' END)
       END AS currency,
       CASE WHEN form IN ('professionalservices', 'profsvcs', 'profservices', 'profsvc', 'ps')
            THEN 'Professional Services'
            WHEN form IN ('softwareservices', 'swsvcs', 'softwareandservices', 'sws') THEN 'Software & Services'
            WHEN form IN ('computehardware', 'computehw', 'chw') THEN 'Compute Hardware'
            WHEN form IN ('cloudplatform', 'cp', 'cloudplat') THEN 'Cloud Platform' END AS standard_segment
FROM stripped
