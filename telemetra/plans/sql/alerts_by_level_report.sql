-- New alerts per level on 2025-06-02, ordered by the level as text.
with current as (
select stt, edt, cur_date, vin, trademark, company, power_type, charge_type, category,
       alert_level, alert_ct
from (
    select *, row_number() over (
        partition by cur_date, stt, edt, vin, alert_level
        order by load_id desc, alert_ct desc nulls last, trademark desc nulls last,
                 company desc nulls last, power_type desc nulls last,
                 charge_type desc nulls last, category desc nulls last) as rn
    from alert_count_loads
)
where rn = 1
)
select try_cast(alert_level as integer) as alert_level, sum(alert_ct)::bigint as alert_ct
from current
where cur_date = date '2025-06-02'
group by alert_level
order by alert_level::varchar asc nulls first
