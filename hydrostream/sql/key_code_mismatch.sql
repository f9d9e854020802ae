select 'measuring_log' as source, partition, seq, key, code from decoded
where reason is null and key is distinct from code
union all
select 'registry_log' as source, partition, seq, key, code from registry
where key is distinct from code
