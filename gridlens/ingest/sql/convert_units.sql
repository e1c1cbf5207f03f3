WITH requests AS (
    SELECT from_unit, to_unit, <<finite amount>> AS amount, [lower(from_unit), lower(to_unit)] AS pair
    FROM unit_conversions
)
SELECT from_unit, to_unit, amount,
       coalesce(pair IN (['kw', 'mw'], ['mw', 'kw'], ['m/s', 'km/h']), false) AS supported,
       CASE pair
           WHEN ['kw', 'mw'] THEN amount / 1000
           WHEN ['mw', 'kw'] THEN amount * 1000
           WHEN ['m/s', 'km/h'] THEN amount * 3.6
       END AS converted
FROM requests
