-- Distance summary rows of 2025-06-02, with odometer state from all earlier frames.
with frames as (select distinct * exclude (ingest_time) from readings),
a as (
    select vin, timestamp, mileage from frames
    where car_status = 1 and vin is not null and timestamp is not null and mileage is not null
),
k as (
    select vin, timestamp, mileage as raw_mileage,
           max(mileage) over w as high
    from a
    window w as (partition by vin order by timestamp, mileage
                 rows between unbounded preceding and 1 preceding)
),
d as (
    select vin, timestamp, raw_mileage,
           greatest(raw_mileage, high)::bigint as mileage,
           (case when high is null then 0 else greatest(raw_mileage - high, 0) end)::bigint as one_count
    from k
),
g as (
    select make_timestamp((timestamp - timestamp % 180000) * 1000) as stt, vin, max(mileage)::bigint as mileage, sum(one_count)::bigint as one_count
    from d group by all
),
s as (
    select stt, stt + interval 3 minute as edt, stt::date as cur_date, vin, mileage, one_count from g
)
select * from s where cur_date >= date '2025-06-02' and cur_date < date '2025-06-03'
