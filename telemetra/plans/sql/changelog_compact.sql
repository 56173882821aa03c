-- Newest register envelope per id; a delete (null after) removes the id.
with env as (
    select distinct on (seq) * from car_changes where source."table" = 'car_info'
),
keyed as (
    select case when after is not null then json_extract_string(after, '$.id')
                else json_extract_string(before, '$.id') end as id,
           seq, after
    from env
)
select id, arg_max_null(after, seq) as value
from keyed
where id is not null
group by id
having arg_max_null(after, seq) is not null
