SELECT * FROM {{best_hits}}
