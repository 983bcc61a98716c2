WITH lives AS (
    SELECT rtrim(meter_number, ' ') AS meter_number,
        min(try(make_date(1900 + 100 * made_cc + made_yy, made_mm, made_dd)))
            FILTER (1900 + 100 * made_cc::BIGINT + made_yy BETWEEN 1000 AND 9999) AS made,
        max(try(make_date(1900 + 100 * install_cc + install_yy, install_mm, install_dd)))
            FILTER (1900 + 100 * install_cc::BIGINT + install_yy BETWEEN 1000 AND 9999) AS installed
    FROM meter
    GROUP BY 1
),
purchases AS (
    SELECT DISTINCT rtrim(meter_number, ' ') AS meter_number, purchase_packed,
        purchase_packed // 10000 % 100 AS a, purchase_packed // 100 % 100 AS b, purchase_packed % 100 AS c
    FROM meter_purchase
    WHERE purchase_packed > 0
),
readings AS (
    SELECT meter_number, purchase_packed,
        coalesce(made, '-infinity') AS earliest, least(installed, DATE '2024-01-15') AS latest,
        [
            try(make_date(2000 + a, b, c)), try(make_date(1900 + a, b, c)),
            try(make_date(2000 + c, a, b)), try(make_date(1900 + c, a, b))
        ] AS dates
    FROM purchases LEFT JOIN lives USING (meter_number)
)
SELECT meter_number, purchase_packed, dates[1] AS purchase_date,
    CASE WHEN best = 2 THEN 'earlier_century' WHEN best > 2 THEN 'month_first' ELSE 'unexplained' END AS fault,
    dates[best] AS repaired_date
FROM (SELECT *, list_position([d >= earliest AND d <= latest FOR d IN dates], true) AS best FROM readings)
WHERE best IS DISTINCT FROM 1
