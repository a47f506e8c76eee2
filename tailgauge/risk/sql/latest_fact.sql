-- uses: valued_positions
SELECT * FROM valued_positions WHERE grain = 'pair' QUALIFY date = max(date) OVER ()
