select partition, seq, key, arrival, code, latitude, longitude from registry
