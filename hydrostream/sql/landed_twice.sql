select 'measuring_log' as source, partition, seq, count(*) as copies from measuring_log
group by partition, seq having count(*) > 1
union all
select 'registry_log' as source, partition, seq, count(*) as copies from registry_log
group by partition, seq having count(*) > 1
