-- uses: location_daily_sales
WITH days AS (
    SELECT *, isodow(business_date) AS weekday, net_sales::DECIMAL(27,4) AS sales
    FROM location_daily_sales
), centred AS (
    SELECT *, median(sales) OVER (PARTITION BY location_key, weekday) AS middle FROM days
), spread AS (
    SELECT *, count(*) OVER peers AS peers, median(abs(sales - middle)) OVER peers AS deviation
    FROM centred
    WINDOW peers AS (PARTITION BY location_key, weekday)
)
SELECT location_key, business_date, net_sales, middle::DOUBLE AS median_sales,
       deviation::DOUBLE AS mad, (sales - middle) * 100 / (deviation * 100) AS score
FROM spread
WHERE peers >= 8 AND deviation > 0 AND abs(sales - middle) > 5 * deviation
