-- Readings between two local bounds at +08:00: 2025-06-02 00:00 local is
-- 2025-06-01 16:00 UTC.
select *
from readings
where timestamp >= epoch_ms(timestamp '2025-06-01 16:00:00')
  and timestamp < epoch_ms(timestamp '2025-06-02 16:00:00')
