select key as code, date_trunc('hour', instant) as hour, count(*) as readings, max(measuring) as max_ph
from decoded
where reason is null and type_measuring = 'pH' and measuring > 7.0 and not isnan(measuring)
  and key is not null and date_valid
group by key, date_trunc('hour', instant)
