-- Live date-code table after the whole change log.
with env as (
    select distinct on (seq) * from car_changes where source."table" = 'car_date_code'
),
img as (
    select seq, op, case when op = 'd' then before else after end as img from env
),
parsed as (
    select seq, op,
           json_extract_string(img, '$.dic_id') as dic_id,
           json_extract_string(img, '$.dic_code') as dic_code,
           json_extract_string(img, '$.code_date') as code_date
    from img
    where json_valid(img) and json_type(img) = 'OBJECT'
),
state as (
    select dic_id, max(seq) as last_seq, max(seq) filter (where op = 'd') as last_del,
           arg_max(dic_code, seq) filter (where op <> 'd' and dic_code is not null) as dic_code,
           max(seq) filter (where op <> 'd' and dic_code is not null) as s_dic_code,
           arg_max(code_date, seq) filter (where op <> 'd' and code_date is not null) as code_date,
           max(seq) filter (where op <> 'd' and code_date is not null) as s_code_date
    from parsed
    where dic_id is not null
    group by dic_id
)
select dic_id,
       case when last_del is null or s_dic_code > last_del then dic_code end as dic_code,
       case when last_del is null or s_code_date > last_del then code_date end as code_date
from state
where last_del is null or last_seq > last_del
