-- Mean current of the first two motors per running frame.
with frames as (select distinct * exclude (ingest_time) from readings),
m as (
    select vin, timestamp,
           (motor_list[1].electric_current::double + motor_list[2].electric_current::double) / 2
               as mean_current
    from frames
    where car_status = 1 and vin is not null and timestamp is not null
)
select * from m where mean_current is not null
