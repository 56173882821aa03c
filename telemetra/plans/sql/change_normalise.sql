-- Row image, op, row key and target table per envelope of the synced tables.
with env as (
    select distinct on (seq) * from car_changes
    where source."table" in ('car_info', 'car_date_code')
),
img as (
    select seq, op, source."table" as tbl,
           case when op = 'd' then before else after end as data
    from env
)
select seq, op,
       case when json_valid(data) and json_type(data) = 'OBJECT' then
            case when tbl = 'car_info' then json_extract_string(data, '$.id')
                 else json_extract_string(data, '$.dic_id') end
       end as row_key,
       'dim_' || tbl as sink_table,
       data
from img
