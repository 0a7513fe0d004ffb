-- uses: months_in_selected_years
SELECT * FROM months_in_selected_years WHERE direction IS NULL OR direction = class
