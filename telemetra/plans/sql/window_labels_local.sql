-- Each frame's 30-minute window with start, end and day as text at +08:00.
with frames as (select distinct * exclude (ingest_time) from readings),
w as (
    select vin, timestamp, make_timestamp((timestamp - timestamp % 1800000) * 1000) as stt from frames
    where vin is not null and timestamp is not null
)
select vin, timestamp, stt, stt + interval 30 minute as edt,
       strftime(stt + interval 8 hour, '%Y-%m-%d %H:%M:%S') as stt_text,
       strftime(stt + interval 30 minute + interval 8 hour, '%Y-%m-%d %H:%M:%S') as edt_text,
       strftime(stt + interval 8 hour, '%Y%m%d') as cur_date
from w
