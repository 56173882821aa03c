-- Per day, levels and totals as two arrays ordered by the level as text.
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
),
levels as (
    select cur_date, alert_level as lvl, sum(alert_ct)::bigint as ct
    from current group by cur_date, alert_level
)
select cur_date,
       list(try_cast(lvl as integer) order by lvl asc nulls first) as categories,
       list(ct order by lvl asc nulls first) as data
from levels
group by cur_date
