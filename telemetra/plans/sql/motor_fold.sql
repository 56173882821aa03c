-- Motor temperature maxima, sums and count per running frame.
with frames as (select distinct * exclude (ingest_time) from readings),
m as (
    select vin, timestamp,
           greatest(0, list_max(list_transform(motor_list, lambda m: m.temperature))) as motor_max_temperature,
           greatest(0, list_max(list_transform(motor_list, lambda m: m.controller_temperature))) as control_max_temperature,
           coalesce(list_sum(list_transform(motor_list, lambda m: m.temperature::bigint)), 0)::bigint as motor_acc_temperature,
           coalesce(list_sum(list_transform(motor_list, lambda m: m.controller_temperature::bigint)), 0)::bigint as control_acc_temperature,
           len(motor_list)::integer as motor_acc_ct
    from frames
    where car_status = 1 and vin is not null and timestamp is not null and len(motor_list) > 0
)
select * from m
