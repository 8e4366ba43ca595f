SELECT * FROM raw_decade
