-- uses: last_unemployment_delivery
SELECT DISTINCT * FROM last_unemployment_delivery
