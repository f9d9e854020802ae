select r.partition, r.seq, r.key, r.value, r.arrival
from rec r
left join (select partition, arg_max(committed_offset, (commit_time, committed_offset)) as position
           from consumer_commits
           where group_id = 'flow-balance-app' and topic = 'measuring_log'
           group by partition) p on r.partition = p.partition
where r.seq >= coalesce(p.position, 0)
