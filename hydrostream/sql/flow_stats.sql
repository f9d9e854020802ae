select key as code, count(*) as readings,
       min(measuring) filter (where not isnan(measuring)) as min_flow,
       max(measuring) filter (where not isnan(measuring)) as max_flow,
       avg(measuring) filter (where not isnan(measuring)) as mean_flow
from keyed_flows group by key
