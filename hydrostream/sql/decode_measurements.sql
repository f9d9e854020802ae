select partition, seq, key, value, code, date_text as date_measuring, type_measuring,
       case when jt_meas is not null then measuring end as measuring,
       jt_meas is not null as has_measuring, jt_date is not null as has_date
from decoded where is_object
