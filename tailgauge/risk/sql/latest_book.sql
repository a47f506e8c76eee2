-- uses: desk_var_fact
SELECT * FROM desk_var_fact QUALIFY date = max(date) OVER () AND exposure_usd != 0
