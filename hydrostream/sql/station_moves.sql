select code, case when n = 1 then 'registered' else 'moved' end as kind, partition, seq, arrival,
       case when n > 1 then prev_latitude end as prev_latitude,
       case when n > 1 then prev_longitude end as prev_longitude, latitude, longitude
from (select *, row_number() over w as n, lag(latitude) over w as prev_latitude,
             lag(longitude) over w as prev_longitude
      from registry where code is not null
      window w as (partition by code order by arrival, partition, seq))
where n = 1 or prev_latitude is distinct from latitude or prev_longitude is distinct from longitude
