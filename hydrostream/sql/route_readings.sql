select 'flow' as route, partition, seq, key, value from decoded
where reason is null and type_measuring = 'Q'
union all
select 'high_ph' as route, partition, seq, key, value from decoded
where reason is null and type_measuring = 'pH' and measuring > 7.0 and not isnan(measuring)
