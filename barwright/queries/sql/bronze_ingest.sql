SELECT * EXCLUDE (position) FROM downloaded
