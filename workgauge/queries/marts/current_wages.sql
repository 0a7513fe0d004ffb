-- uses: last_wages_delivery
SELECT DISTINCT * FROM last_wages_delivery
