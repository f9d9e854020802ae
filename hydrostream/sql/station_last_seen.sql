select key as code, count(*) as readings, max(arrival) as last_arrival,
       max(instant) filter (where date_valid) as last_measured,
       list_sort(list_distinct(list(type_measuring) filter (where type_measuring is not null))) as types
from decoded where reason is null and key is not null group by key
