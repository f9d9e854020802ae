select partition, seq, key, value, measuring from decoded
where reason is null and type_measuring = 'pH' and measuring > 7.0 and not isnan(measuring)
