select b.code, b."count", b.measuring, b.date_measuring,
       struct_pack(lat := r.latitude, lon := r.longitude) as location
from (select key as code, count(*) as "count", cast(sum(measuring_int) as bigint) as measuring,
             replace(strftime(greatest(max(instant), timestamp '1970-01-01'),
                              '%Y-%m-%dT%H:%M:%S.%gZ'), '.000Z', 'Z') as date_measuring
      from keyed_flows group by key) b
join latest_registry r on b.code = r.code
