select partition, seq, key, type_measuring, instant as measured, arrival,
       cast(floor((epoch_us(arrival) - epoch_us(instant)) / 1000000) as bigint) as delay_seconds
from decoded
where reason is null and date_valid and epoch_us(arrival) - epoch_us(instant) > 3600000000
