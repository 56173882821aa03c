-- Vehicles added, removed or changed between the snapshot and the change log.
with reg as (
with env as (
    select distinct on (seq) * from car_changes where source."table" = 'car_info'
),
img as (
    select seq, op, case when op = 'd' then before else after end as img from env
),
parsed as (
    select seq, op,
           json_extract_string(img, '$.id') as id,
           json_extract_string(img, '$.trademark') as trademark,
           json_extract_string(img, '$.company') as company,
           json_extract_string(img, '$.power_type') as power_type,
           json_extract_string(img, '$.charge_type') as charge_type,
           json_extract_string(img, '$.category') as category
    from img
    where json_valid(img) and json_type(img) = 'OBJECT'
),
state as (
    select id, max(seq) as last_seq, max(seq) filter (where op = 'd') as last_del,
           arg_max(trademark, seq) filter (where op <> 'd' and trademark is not null) as trademark,
           max(seq) filter (where op <> 'd' and trademark is not null) as s_trademark,
           arg_max(company, seq) filter (where op <> 'd' and company is not null) as company,
           max(seq) filter (where op <> 'd' and company is not null) as s_company,
           arg_max(power_type, seq) filter (where op <> 'd' and power_type is not null) as power_type,
           max(seq) filter (where op <> 'd' and power_type is not null) as s_power_type,
           arg_max(charge_type, seq) filter (where op <> 'd' and charge_type is not null) as charge_type,
           max(seq) filter (where op <> 'd' and charge_type is not null) as s_charge_type,
           arg_max(category, seq) filter (where op <> 'd' and category is not null) as category,
           max(seq) filter (where op <> 'd' and category is not null) as s_category
    from parsed
    where id is not null
    group by id
)
select id,
       case when last_del is null or s_trademark > last_del then trademark end as trademark,
       case when last_del is null or s_company > last_del then company end as company,
       case when last_del is null or s_power_type > last_del then power_type end as power_type,
       case when last_del is null or s_charge_type > last_del then charge_type end as charge_type,
       case when last_del is null or s_category > last_del then category end as category
from state
where last_del is null or last_seq > last_del
),
j as (
    select coalesce(s.id, c.id) as id, s.id is not null as in_s, c.id is not null as in_c,
           case when s.trademark is distinct from c.trademark then ['trademark'] else [] end || case when s.company is distinct from c.company then ['company'] else [] end || case when s.power_type is distinct from c.power_type then ['power_type'] else [] end || case when s.charge_type is distinct from c.charge_type then ['charge_type'] else [] end || case when s.category is distinct from c.category then ['category'] else [] end as diffs
    from car_info s full outer join reg c on s.id = c.id
)
select id,
       case when in_s and in_c then 'changed' when in_c then 'added' else 'removed' end as status,
       case when in_s and in_c then diffs else []::varchar[] end as changed_fields
from j
where not (in_s and in_c) or len(diffs) > 0
