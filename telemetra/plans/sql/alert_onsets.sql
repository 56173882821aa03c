-- New-alert flag per alert frame.
with frames as (select distinct * exclude (ingest_time) from readings),
a as (
    select vin, timestamp, alarm_level, alarm_sign from frames
    where alarm_level > 0 and vin is not null and timestamp is not null and alarm_sign is not null
),
k as (
    select *, (case when lag(alarm_sign) over w is null or lag(alarm_sign) over w <> alarm_sign
                    then 1 else 0 end)::integer as alert_ct
    from a
    window w as (partition by vin order by timestamp, alarm_sign, alarm_level)
)
select vin, timestamp, alarm_level, alarm_sign, alert_ct from k
