-- uses: last_cpi_delivery
SELECT DISTINCT * FROM last_cpi_delivery
