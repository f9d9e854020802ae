select key as code, count(*) as "count", cast(sum(measuring_int) as bigint) as measuring,
       replace(strftime(greatest(max(instant), timestamp '1970-01-01'), '%Y-%m-%dT%H:%M:%S.%gZ'),
               '.000Z', 'Z') as date_measuring
from keyed_flows where key not in (select code from latest_registry) group by key
