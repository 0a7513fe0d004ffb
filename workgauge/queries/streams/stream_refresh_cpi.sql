-- uses: current_cpi
SELECT * FROM current_cpi
