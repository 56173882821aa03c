-- Sum of two-motor mean currents per running vehicle and 10 minutes.
with frames as (select distinct * exclude (ingest_time) from readings),
m as (
    select vin, timestamp,
           (motor_list[1].electric_current::double + motor_list[2].electric_current::double) / 2
               as mean_current
    from frames
    where car_status = 1 and vin is not null and timestamp is not null
)
select make_timestamp((timestamp - timestamp % 600000) * 1000) as stt, make_timestamp((timestamp - timestamp % 600000) * 1000) + interval 10 minute as edt,
       make_timestamp((timestamp - timestamp % 600000) * 1000)::date as cur_date, vin,
       sum(mean_current) as sum_electric, count(*)::integer as electric_count
from m where mean_current is not null
group by all
