-- Current motor summary: per key the row of the highest load, ties broken by
-- the greatest measures and then attributes (nulls lowest).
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
