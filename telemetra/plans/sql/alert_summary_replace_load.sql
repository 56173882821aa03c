-- Current alert summary: per key the row of the highest load, ties broken by
-- the greatest count and then attributes (nulls lowest).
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
