-- uses: latest_var_change, total_var, stress_loss
SELECT as_of_date, (SELECT * FROM total_var) AS total_var_95_usd, (SELECT * FROM stress_loss) AS stress_loss_1pct,
       var_change_display, change_class
FROM latest_var_change
