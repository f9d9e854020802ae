select key as code, seq, count(*) over w as "count",
       cast(sum(measuring_int) over w as bigint) as measuring,
       replace(strftime(greatest(max(instant) over w, timestamp '1970-01-01'),
                        '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') as date_measuring
from keyed_flows
window w as (partition by key order by seq rows between unbounded preceding and current row)
