-- Registry records, one per (partition, seq), decoded to code, latitude and
-- longitude text (a bare number keeps the text it was written with).
reg_rec as (
  select distinct on (partition, seq) key, value, partition, seq, arrival
  from registry_log
),
reg_obj as (
  select *,
    coalesce(case when value is not null and json_valid(value)
                  then json_type(value) = 'OBJECT'
                       and not regexp_matches(value, ',\s*[}\]]')
                       and not regexp_matches(value, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')
             end, false) as decodable
  from reg_rec
),
registry as (
  select partition, seq, key, arrival,
    case when json_type(value, '$.code') in ('VARCHAR', 'BOOLEAN') then json_extract_string(value, '$.code')
         when json_type(value, '$.code') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           then regexp_extract(value, '"code"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) end as code,
    case when json_type(value, '$.latitude') in ('VARCHAR', 'BOOLEAN') then json_extract_string(value, '$.latitude')
         when json_type(value, '$.latitude') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           then regexp_extract(value, '"latitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) end as latitude,
    case when json_type(value, '$.longitude') in ('VARCHAR', 'BOOLEAN') then json_extract_string(value, '$.longitude')
         when json_type(value, '$.longitude') in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           then regexp_extract(value, '"longitude"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) end as longitude
  from reg_obj where decodable
),
latest_registry as (
  select code, latitude, longitude from (
    select *, row_number() over (partition by code order by arrival desc, partition desc, seq desc) as rn
    from registry where code is not null) where rn = 1
)
