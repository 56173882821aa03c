-- Charge-cycle starts split fast and slow, latch without expiry.
with frames as (select distinct * exclude (ingest_time) from readings),
a as (
    select vin, timestamp, charge_status, electric_current,
           case when charge_status in (1, 2) then 1 when charge_status in (3, 4) then 0 end as s
    from frames
    where vin is not null and timestamp is not null and charge_status is not null
      and electric_current is not null
),
k as (
    select *, (case when charge_status in (1, 2) and coalesce(last_value(s ignore nulls) over w, 0) = 0
                    then 1 else 0 end)::integer as c
    from a
    window w as (partition by vin order by timestamp, charge_status, electric_current
                 rows between unbounded preceding and 1 preceding)
)
select vin, timestamp, charge_status, electric_current, c as charge_cycles,
       (case when electric_current > 180 then 0 else c end)::integer as charge_slow_cycles,
       (case when electric_current > 180 then c else 0 end)::integer as charge_fast_cycles
from k
