select partition, seq, key, value, reason from decoded where reason is not null
