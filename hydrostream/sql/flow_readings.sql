select partition, seq, key, value from decoded where reason is null and type_measuring = 'Q'
