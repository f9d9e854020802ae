select key as code, cast(instant as date) as day, count(*) as "count",
       cast(sum(measuring_int) as bigint) as measuring,
       replace(strftime(max(instant), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') as date_measuring
from keyed_flows group by key, cast(instant as date)
