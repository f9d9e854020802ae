select key, value, count(*) as copies, min(arrival) as first_arrival, max(arrival) as last_arrival
from rec where value is not null group by key, value having count(*) > 1
