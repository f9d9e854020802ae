-- Measurement records, one per (partition, seq), with their payload fields,
-- validity and the reason an invalid record is rejected.  DuckDB's JSON
-- reader also accepts trailing commas and bare NaN, so those are refused
-- with extra patterns.
rec as (
  select distinct on (partition, seq) key, value, partition, seq, arrival
  from measuring_log
),
obj as (
  select *,
    coalesce(case when value is not null and json_valid(value)
                  then json_type(value) = 'OBJECT'
                       and not regexp_matches(value, ',\s*[}\]]')
                       and not regexp_matches(value, '[:\[,]\s*-?(NaN|Infinity)\s*[,}\]]')
             end, false) as is_object
  from rec
),
typed as (
  select *,
    case when is_object then json_type(value, '$.type_measuring') end as jt_type,
    case when is_object then json_type(value, '$.measuring') end as jt_meas,
    case when is_object then json_type(value, '$.date_measuring') end as jt_date,
    case when is_object then json_type(value, '$.code') end as jt_code
  from obj
),
fields as (
  select *,
    case when jt_type in ('VARCHAR', 'BOOLEAN') then json_extract_string(value, '$.type_measuring')
         when jt_type in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           then regexp_extract(value, '"type_measuring"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    end as type_measuring,
    case when jt_code in ('VARCHAR', 'BOOLEAN') then json_extract_string(value, '$.code')
         when jt_code in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           then regexp_extract(value, '"code"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    end as code,
    case when jt_date = 'VARCHAR' then json_extract_string(value, '$.date_measuring')
         when jt_date = 'BOOLEAN' then json_extract_string(value, '$.date_measuring')
         when jt_date in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           then regexp_extract(value, '"date_measuring"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    end as date_text,
    case when jt_meas = 'VARCHAR'
           then regexp_replace(json_extract_string(value, '$.measuring'), '^\s+|\s+$', '', 'g')
    end as meas_text
  from typed
),
measured as (
  select *,
    case when jt_meas in ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           then cast(json_extract_string(value, '$.measuring') as double)
         when jt_meas = 'VARCHAR' then
           case when regexp_full_match(meas_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  then cast(meas_text as double)
                when meas_text = 'NaN' then cast('NaN' as double)
                else 0.0 end
         when jt_meas = 'BOOLEAN'
           then case when json_extract_string(value, '$.measuring') = 'true' then 1.0 else 0.0 end
         else 0.0
    end as measuring,
    coalesce(regexp_full_match(date_text,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?Z')
             and try_strptime(left(date_text, 19), '%Y-%m-%dT%H:%M:%S') is not null,
             false) as date_valid
  from fields
),
decoded as (
  select *,
    case when jt_meas in ('BIGINT', 'UBIGINT', 'HUGEINT')
           then cast(json_extract_string(value, '$.measuring') as bigint)
         when isnan(measuring) then cast(0 as bigint)
         else cast(trunc(measuring) as bigint)
    end as measuring_int,
    case when date_valid then
      try_strptime(left(date_text, 19), '%Y-%m-%dT%H:%M:%S')
      + to_milliseconds(cast(rpad(regexp_extract(date_text, '[.]([0-9]{1,3})', 1), 3, '0') as bigint))
    end as instant,
    case when value is null then 'null_value'
         when not is_object then 'bad_json'
         when jt_type is null then 'no_type'
         when jt_meas is null and (coalesce(type_measuring = 'pH', false)
                                   or (key is not null and coalesce(type_measuring = 'Q', false)))
           then 'no_value'
         when key is not null and coalesce(type_measuring = 'Q', false) and jt_date is null
           then 'no_time'
         when key is not null and coalesce(type_measuring = 'Q', false) and not date_valid
           then 'bad_time'
    end as reason
  from measured
),
keyed_flows as (
  select * from decoded where reason is null and key is not null and type_measuring = 'Q'
)
