-- uses: var_delta
SELECT as_of_date, var_change_display,
       CASE WHEN contains(var_change_display, '+') THEN 'up'
            WHEN contains(var_change_display, '-') THEN 'down'
            WHEN var_change_display IS NOT NULL THEN 'flat' END AS change_class
FROM (SELECT max(date) AS as_of_date, max(var_change_display) AS var_change_display FROM var_delta WHERE days_ago = 1)
