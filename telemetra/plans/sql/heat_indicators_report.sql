-- Per day and power type the four heat indicators in dashboard order.
with current as (
select stt, edt, cur_date, vin, trademark, company, power_type, charge_type, category,
       motor_max_temperature, control_max_temperature, motor_acc_temperature,
       control_acc_temperature, motor_acc_ct
from (
    select *, row_number() over (
        partition by cur_date, stt, edt, vin
        order by load_id desc, motor_acc_ct desc nulls last, motor_acc_temperature desc nulls last,
                 control_acc_temperature desc nulls last, motor_max_temperature desc nulls last,
                 control_max_temperature desc nulls last, trademark desc nulls last,
                 company desc nulls last, power_type desc nulls last,
                 charge_type desc nulls last, category desc nulls last) as rn
    from motor_heat_loads
)
where rn = 1
),
h as (
    select cur_date, power_type,
           max(motor_max_temperature)::double as m1,
           sum(motor_acc_temperature)::double / nullif(sum(motor_acc_ct), 0) as m2,
           max(control_max_temperature)::double as m3,
           sum(control_acc_temperature)::double / nullif(sum(motor_acc_ct), 0) as m4
    from current group by cur_date, power_type
)
select cur_date, power_type, 1 as position, 'motor_max_temperature' as name, m1 as value from h
union all select cur_date, power_type, 2, 'motor_avg_temperature', m2 from h
union all select cur_date, power_type, 3, 'control_max_temperature', m3 from h
union all select cur_date, power_type, 4, 'control_avg_temperature', m4 from h
