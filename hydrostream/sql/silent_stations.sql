select r.code, r.latitude, r.longitude,
       (select count(*) from decoded d where d.reason is null and d.key = r.code) as readings
from latest_registry r
where r.code not in (select key from keyed_flows)
