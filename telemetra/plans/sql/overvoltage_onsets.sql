-- Over-voltage onsets with a latch that re-arms only below 35.
with frames as (select distinct * exclude (ingest_time) from readings),
a as (
    select vin, timestamp, max_voltage,
           case when max_voltage > 35 then 1 when max_voltage < 35 then 0 end as s
    from frames
    where vin is not null and timestamp is not null and max_voltage is not null
)
select vin, timestamp, max_voltage,
       (case when max_voltage > 35 and coalesce(last_value(s ignore nulls) over w, 0) = 0
             then 1 else 0 end)::integer as battery_voltage_warn_times
from a
window w as (partition by vin order by timestamp, max_voltage
             rows between unbounded preceding and 1 preceding)
