-- Motor heat per power type on 2025-06-02, averages weighted by motor readings.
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
)
select power_type,
       max(motor_max_temperature) as motor_max_temperature,
       max(control_max_temperature) as control_max_temperature,
       sum(motor_acc_temperature)::double / nullif(sum(motor_acc_ct), 0) as motor_avg_temperature,
       sum(control_acc_temperature)::double / nullif(sum(motor_acc_ct), 0) as control_avg_temperature
from current
where cur_date = date '2025-06-02'
group by power_type
