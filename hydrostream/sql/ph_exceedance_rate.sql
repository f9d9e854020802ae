select key as code, count(*) as ph_readings,
       count(*) filter (where measuring > 7.0 and not isnan(measuring)) as above,
       cast(count(*) filter (where measuring > 7.0 and not isnan(measuring)) as double) / count(*) as share
from decoded where reason is null and key is not null and type_measuring = 'pH' group by key
