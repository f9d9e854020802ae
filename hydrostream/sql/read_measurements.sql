select distinct on (partition, seq) key, value, partition, seq, arrival from measuring_log
