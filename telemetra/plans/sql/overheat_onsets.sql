-- Overheating onset flag per frame.
with frames as (select distinct * exclude (ingest_time) from readings),
a as (
    select vin, timestamp, max_temperature, (max_temperature > 350) as hot from frames
    where vin is not null and timestamp is not null and max_temperature is not null
),
k as (
    select *, (case when hot and not coalesce(lag(hot) over w, false) then 1 else 0 end)::integer
              as battery_abnormal_ct
    from a
    window w as (partition by vin order by timestamp, max_temperature)
)
select vin, timestamp, max_temperature, battery_abnormal_ct from k
