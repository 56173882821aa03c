-- New alert onsets per vehicle, level and 30-minute window, with register attributes.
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
frames as (select distinct * exclude (ingest_time) from readings),
a as (
    select vin, timestamp, alarm_level, alarm_sign from frames
    where alarm_level > 0 and vin is not null and timestamp is not null and alarm_sign is not null
),
k as (
    select *, (case when lag(alarm_sign) over w is null or lag(alarm_sign) over w <> alarm_sign
                    then 1 else 0 end)::integer as alert_ct
    from a
    window w as (partition by vin order by timestamp, alarm_sign, alarm_level)
),
g as (
    select make_timestamp((timestamp - timestamp % 1800000) * 1000) as stt, vin, alarm_level::varchar as alert_level, sum(alert_ct)::bigint as alert_ct
    from k group by all
)
select g.stt, g.stt + interval 30 minute as edt, g.stt::date as cur_date, g.vin,
       reg.trademark, reg.company, reg.power_type, reg.charge_type, reg.category, g.alert_level, g.alert_ct
from g left join reg on g.vin = reg.id
