-- The purchase dates as recorded, real or not.
SELECT rtrim(meter_number, ' ') AS meter_number,
    CASE WHEN purchase_packed > 0 THEN printf('%d-%d-%d',
        2000 + purchase_packed // 10000 % 100, purchase_packed // 100 % 100, purchase_packed % 100) END AS purchase_date
FROM meter_purchase
