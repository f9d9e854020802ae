select cast(row_number() over (order by measuring desc, code) as integer) as rank, code, "count",
       measuring, date_measuring
from (select key as code, count(*) as "count", cast(sum(measuring_int) as bigint) as measuring,
             replace(strftime(greatest(max(instant), timestamp '1970-01-01'),
                              '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') as date_measuring
      from keyed_flows group by key)
order by measuring desc, code limit 10
