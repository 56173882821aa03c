-- Charging frames, insulation resistance widened to 64 bits.
select vin, timestamp, voltage, electric_current, insulation_resistance::bigint as insulation_resistance
from readings
where charge_status in (1, 2, 4)
