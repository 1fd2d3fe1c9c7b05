SELECT * FROM downloaded_gold
